SELECT unique_key, ingested_at, count(*) AS row_count
FROM service_requests
GROUP BY 1, 2
HAVING row_count > 1
