SELECT
    sum(request_count)::BIGINT AS total_requests,
    sum(closed_request_count)::BIGINT AS closed_requests,
    sum(open_request_count)::BIGINT AS open_requests,
    closed_requests / total_requests AS closure_rate,
    avg(median_days_to_close) AS avg_median_days_to_close,
    avg(p90_days_to_close) AS avg_p90_days_to_close,
    avg(closed_request_share) AS avg_closed_request_share
FROM borough_mart
