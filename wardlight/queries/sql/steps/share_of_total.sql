SELECT
    open_data_channel_type,
    count(*) AS request_count,
    (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10000
        AS request_share
FROM service_requests
GROUP BY 1
