SELECT borough_trim AS borough, count(*) AS request_count FROM dated GROUP BY 1
