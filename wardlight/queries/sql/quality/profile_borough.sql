SELECT
    borough,
    count(*) AS request_count,
    (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100
        AS percent_of_rows
FROM service_requests
GROUP BY 1
