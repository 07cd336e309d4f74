SELECT
    count(*) AS total_rows,
    count(DISTINCT unique_key) AS distinct_unique_keys,
    total_rows - distinct_unique_keys AS duplicate_unique_key_rows
FROM service_requests
