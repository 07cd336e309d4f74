WITH records AS (
    SELECT
        extract_id, page_offset,
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S+00:00') AS ingested_at,
        unnest(json_extract(json, '$[*]')) AS record, unnest(range(records)) AS place
    FROM run_steps
    WHERE extract_id IN (SELECT extract_id FROM run_steps WHERE ending = 'complete')
)
SELECT
    extract_id,
    row_number() OVER (PARTITION BY extract_id ORDER BY page_offset, place) AS record_no,
    unnest(json_transform(record, '{
        "unique_key": "TEXT", "created_date": "TEXT", "closed_date": "TEXT", "agency": "TEXT",
        "agency_name": "TEXT", "complaint_type": "TEXT", "descriptor": "TEXT",
        "location_type": "TEXT", "incident_zip": "TEXT", "city": "TEXT", "status": "TEXT",
        "due_date": "TEXT", "resolution_description": "TEXT",
        "resolution_action_updated_date": "TEXT", "community_board": "TEXT",
        "council_district": "TEXT", "police_precinct": "TEXT", "borough": "TEXT",
        "open_data_channel_type": "TEXT", "latitude": "TEXT", "longitude": "TEXT"}')),
    ingested_at
FROM records
