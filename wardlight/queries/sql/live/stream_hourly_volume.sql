SELECT created_hour, count(DISTINCT (unique_key, created)) AS request_count
FROM versions
WHERE created IS NOT NULL
GROUP BY 1
