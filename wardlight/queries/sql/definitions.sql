-- Tables that the statements in the folders beside this file may read.
WITH RECURSIVE

raw_names AS (SELECT list(column_name) AS names FROM (DESCRIBE service_requests)),

line_members AS (
    SELECT
        extract_lines.*,
        regexp_full_match(line, '[\s\v\x{85}\p{Z}]*') AS is_blank,
        CASE WHEN json_valid(line) THEN line END AS json,
        list_min([name FOR name IN json_keys(json) IF NOT list_contains(names, name)]) AS stranger,
        list_min([name FOR name IN names IF json_type(json, name) IN ('ARRAY', 'OBJECT')]) AS nested
    FROM extract_lines, raw_names
),
judged_lines AS (
    SELECT
        *,
        CASE
            WHEN is_blank THEN NULL
            WHEN json IS NULL THEN 'malformed'
            WHEN json_type(json) != 'OBJECT' THEN 'not_object'
            WHEN stranger IS NOT NULL THEN 'unknown_field'
            WHEN nested IS NOT NULL THEN 'nested_value'
        END AS reason
    FROM line_members
),
good_lines AS (
    SELECT
        line_id,
        file_name NOT IN (SELECT file_name FROM judged_lines WHERE reason IS NOT NULL) AS accepted,
        unnest(json_transform(json, '{
            "unique_key": "TEXT", "created_date": "TEXT", "closed_date": "TEXT", "agency": "TEXT",
            "agency_name": "TEXT", "complaint_type": "TEXT", "descriptor": "TEXT",
            "location_type": "TEXT", "incident_zip": "TEXT", "city": "TEXT", "status": "TEXT",
            "due_date": "TEXT", "resolution_description": "TEXT",
            "resolution_action_updated_date": "TEXT", "community_board": "TEXT",
            "council_district": "TEXT", "police_precinct": "TEXT", "borough": "TEXT",
            "open_data_channel_type": "TEXT", "latitude": "TEXT", "longitude": "TEXT",
            "ingested_at": "TEXT"}'))
    FROM judged_lines
    WHERE reason IS NULL AND NOT is_blank
),
loaded_rows AS (SELECT * EXCLUDE (line_id, accepted) FROM good_lines WHERE accepted),

-- The walk of each API run through its log, one row per call that the run wanted to make.
logged_calls AS (
    SELECT
        *,
        http_status IS NULL OR http_status IN (429, 500, 502, 503, 504) AS retry,
        CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS json,
        CASE WHEN json_type(json) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(json, '$[*]'))
            THEN json_array_length(json)::BIGINT END AS records
    FROM api_responses
    QUALIFY response_id = min(response_id) OVER (PARTITION BY extract_id, page_offset, attempt)
),
wanted_calls AS (
    SELECT DISTINCT extract_id, 0::BIGINT AS page_offset, 1 AS attempt FROM api_responses
    UNION ALL
    SELECT extract_id, page_offset + if(retry, 0, records), if(retry, attempt + 1, 1)
    FROM wanted_calls JOIN logged_calls USING (extract_id, page_offset, attempt)
    WHERE if(retry, attempt < 3, records > 0 AND records >= page_limit)
),
run_steps AS (
    SELECT
        *,
        CASE
            WHEN response_id IS NULL THEN 'stopped'
            WHEN retry THEN if(attempt = 3, 'gave_up', NULL)
            WHEN http_status != 200 THEN 'refused'
            WHEN records IS NULL THEN 'bad_body'
            WHEN records = 0 OR records < page_limit THEN 'complete'
        END AS ending
    FROM wanted_calls LEFT JOIN logged_calls USING (extract_id, page_offset, attempt)
),

-- Raw rows of every origin, with x_trim and x_tidy for each column x, and the parsed values.
every_row AS NOT MATERIALIZED (
    SELECT 'lines' AS origin, * FROM good_lines
    UNION ALL SELECT 'requests', NULL, NULL, * FROM service_requests
    UNION ALL SELECT 'updates', NULL, NULL, * FROM request_updates
),
trimmed AS NOT MATERIALIZED (
    SELECT
        *,
        regexp_replace(
            COLUMNS(* EXCLUDE (origin, line_id, accepted)),
            '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'
        ) AS "\0_trim",
        regexp_extract(ingested_at, '^(.*)\+00:00$', 1) AS stamp_date
    FROM every_row
),
parsed AS NOT MATERIALIZED (
    SELECT
        *,
        coalesce(nullif(COLUMNS('^(.*)_trim$'), ''), 'UNKNOWN') AS "\1_tidy",
        CASE WHEN COLUMNS('^(.*)_date$') NOT LIKE '0000%' AND regexp_full_match(
            COLUMNS('^(.*)_date$'), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        ) THEN try_cast(left(COLUMNS('^(.*)_date$'), 26) AS TIMESTAMP) END AS "\1",
        CASE WHEN regexp_full_match(
            COLUMNS('^(lat|lon).*itude_trim$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        ) THEN try_cast(COLUMNS('^(lat|lon).*itude_trim$') AS DOUBLE) END AS "\1"
    FROM trimmed
),
typed AS NOT MATERIALIZED (
    SELECT
        * REPLACE (upper(borough_trim) AS borough_trim, upper(borough_tidy) AS borough_tidy),
        created::DATE AS created_day,
        date_trunc('month', created)::DATE AS month_start,
        date_trunc('hour', created) AS created_hour,
        coalesce(closed_date_trim != '', false) AS is_closed,
        closed > due AS is_late,
        lat BETWEEN 40.4 AND 41.0 AND lon BETWEEN -74.3 AND -73.6 AS is_located,
        CASE WHEN closed >= created THEN date_sub('hour', created_hour, closed) END AS hours
    FROM parsed
),
staged_rows AS NOT MATERIALIZED (
    SELECT
        origin, line_id, unique_key, created AS created_datetime, closed AS closed_datetime,
        due AS due_datetime, resolution_action_updated AS resolution_action_updated_datetime,
        agency, agency_name, complaint_type, descriptor, location_type, incident_zip, city, status,
        resolution_description, community_board, council_district, police_precinct,
        borough_trim AS borough, open_data_channel_type, lat AS latitude, lon AS longitude,
        ingested_at, is_closed,
        typed.latitude IS NOT NULL AND typed.longitude IS NOT NULL AND is_located
            AS has_valid_coordinates,
        hours / 24 AS days_to_close, is_late
    FROM typed
),
staged AS (SELECT * EXCLUDE (origin, line_id) FROM staged_rows WHERE origin = 'requests'),
requests AS (FROM typed WHERE origin = 'requests'),
dated AS (FROM requests WHERE created IS NOT NULL),

-- Versions of requests from both tables; the lowest `age` is the newest.
versions AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY [
        coalesce('+' || value, '') FOR value IN [
            ingested_at, created_date, closed_date, agency, agency_name, complaint_type, descriptor,
            location_type, incident_zip, city, status, due_date, resolution_description,
            resolution_action_updated_date, community_board, council_district, police_precinct,
            borough, open_data_channel_type, latitude, longitude
        ]] DESC, origin) AS age
    FROM typed
    WHERE origin != 'lines' AND unique_key_trim != ''
),
newest_by_origin AS (FROM versions QUALIFY age = min(age) OVER (PARTITION BY unique_key, origin)),
newest_request AS (FROM newest_by_origin WHERE origin = 'requests'),
newest_update AS (FROM newest_by_origin WHERE origin = 'updates'),
newest_overall AS (FROM versions WHERE age = 1),
observations AS (
    FROM versions
    WHERE ingested_at_trim != ''
    QUALIFY age = min(age) OVER (PARTITION BY unique_key, ingested_at)
),
reports AS (
    SELECT unique_key, created, closed, hours, lat, lon, agency_tidy, complaint_type_trim AS kind
    FROM newest_request
    WHERE created IS NOT NULL AND is_located AND complaint_type_trim != ''
),
report_pairs AS (
    SELECT
        a.unique_key, b.unique_key AS other_key, b.created AS other_created,
        (epoch_us(a.created) - epoch_us(b.created)) / 1e6 AS gap_seconds,
        12742000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS distance_m
    FROM reports a JOIN reports b USING (kind)
    WHERE b.created BETWEEN a.created - INTERVAL 60 MINUTE AND a.created
        AND (b.created < a.created OR b.unique_key < a.unique_key)
        AND distance_m <= 100
),

latest_profiles AS (
    FROM area_profiles
    QUALIFY 1 = row_number() OVER (
        PARTITION BY area_type, area_code ORDER BY survey_year DESC, profile_id DESC
    )
),

hourly_mart AS (
    SELECT
        created_day AS created_date, created_hour, borough_trim AS borough, agency, agency_name,
        complaint_type, status, {measures}
    FROM dated
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
borough_mart AS (
    SELECT created_day AS created_date, borough_trim AS borough, {measures} FROM dated GROUP BY 1, 2
),
type_mart AS (
    SELECT
        complaint_type, {measures},
        count(DISTINCT borough_trim) AS borough_count,
        count(DISTINCT agency) AS agency_count,
        (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10000
            AS request_share
    FROM dated
    GROUP BY 1
),
agency_mart AS (
    SELECT
        agency, agency_name, {measures},
        count(DISTINCT complaint_type) AS complaint_type_count,
        count(DISTINCT borough_trim) AS borough_count,
        (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10000
            AS request_share
    FROM dated
    GROUP BY 1, 2
),
geography_mart AS (
    SELECT
        created_day AS created_date, borough_tidy AS borough,
        council_district_tidy AS council_district, community_board_tidy AS community_board,
        agency_tidy AS agency, agency_name_tidy AS agency_name,
        complaint_type_tidy AS complaint_type, {measures}
    FROM dated
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
stacked_marts AS (
    SELECT 'mart_daily_borough' AS model_name, created_date::TEXT AS grain_value,
        COLUMNS('request_count') FROM borough_mart
    UNION ALL SELECT 'mart_complaint_type', complaint_type, COLUMNS('request_count') FROM type_mart
    UNION ALL SELECT 'mart_agency_performance', agency, COLUMNS('request_count') FROM agency_mart
),
mart_gap AS (
    SELECT
        count(*) AS staging_request_count, count(created) AS mart_request_count,
        count(*) - count(created) AS difference
    FROM requests
    HAVING difference != 0 AND mart_request_count > 0
)
