SELECT
    count(*) AS total_rows,
    count(DISTINCT unique_key) AS distinct_unique_keys,
    total_rows - distinct_unique_keys AS duplicate_unique_key_rows,
    min(created) AS min_created_datetime,
    max(created) AS max_created_datetime,
    count(*) - count(created_date) AS rows_missing_created_date,
    count(*) - count(nullif(COLUMNS(
        '^(unique_key|c\w+ed_date|agency\w*|complaint_type|descriptor|incident_zip|status|due_date'
        || '|community_board|council_district|borough|\w+itude)_trim$'
    ), '')) AS "missing_\1",
    count(created_date) - count(created) AS unparseable_created_date,
    count(closed_date) - count(closed) AS unparseable_closed_date,
    count(due_date) - count(due) AS unparseable_due_date,
    count(latitude) - count(lat) AS unparseable_latitude,
    count(longitude) - count(lon) AS unparseable_longitude,
    count(*) FILTER (closed < created) AS closed_before_created,
    count(*) FILTER (due < created) AS due_before_created,
    count(lat + lon) FILTER (NOT is_located) AS coordinates_outside_bounds
FROM requests
