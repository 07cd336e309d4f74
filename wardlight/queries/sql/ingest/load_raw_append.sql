SELECT
    (SELECT count(*) FROM loaded_rows) AS rows_loaded,
    count(*) AS total_rows,
    count(DISTINCT unique_key) AS distinct_unique_keys,
    min(created_date) AS min_created_date,
    max(created_date) AS max_created_date,
    count(*) FILTER (closed_date IS NULL) AS rows_missing_closed_date,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS rows_missing_coordinates
FROM (FROM service_requests UNION ALL FROM loaded_rows)
