SELECT
    created_hour - to_hours(range) AS window_start, borough_tidy AS borough,
    complaint_type_tidy AS complaint_type, count(*) AS request_count,
    (sum(count(*)) OVER (PARTITION BY window_start, borough_tidy))::BIGINT AS borough_count
FROM dated, range(6)
GROUP BY 1, 2, 3
QUALIFY request_count >= 5 AND 2 * request_count > borough_count
