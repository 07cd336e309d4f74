SELECT
    agency, isodow(created)::INT AS day_of_week, hour(created)::INT AS hour_of_day, {volumes},
    count(*) FILTER (is_late) AS late_request_count
FROM dated
GROUP BY 1, 2, 3
