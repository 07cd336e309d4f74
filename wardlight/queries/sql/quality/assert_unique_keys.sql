SELECT unique_key, count(*) AS row_count, count(DISTINCT service_requests) AS distinct_row_count
FROM service_requests
WHERE unique_key IS NOT NULL
GROUP BY 1
HAVING row_count > 1
