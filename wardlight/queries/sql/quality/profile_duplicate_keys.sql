SELECT unique_key, count(*) AS row_count
FROM service_requests
GROUP BY 1
HAVING row_count > 1
ORDER BY row_count DESC, unique_key NULLS FIRST
LIMIT 100
