SELECT city, count(*) AS request_count FROM service_requests GROUP BY 1 ORDER BY 2 DESC, 1
