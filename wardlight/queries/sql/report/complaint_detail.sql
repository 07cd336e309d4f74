SELECT
    complaint_type, request_count, closed_request_count, open_request_count, request_share,
    median_days_to_close, p90_days_to_close, closed_request_share, late_closed_request_share
FROM type_mart
