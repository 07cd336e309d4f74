SELECT
    borough,
    sum(request_count)::BIGINT AS request_count,
    avg(median_days_to_close) AS avg_median_days_to_close
FROM borough_mart
GROUP BY 1
