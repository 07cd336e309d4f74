SELECT created_hour, count(*) AS request_count FROM dated GROUP BY 1
