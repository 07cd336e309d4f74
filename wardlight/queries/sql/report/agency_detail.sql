SELECT
    agency, agency_name, request_count, closed_request_count, open_request_count, request_share,
    complaint_type_count, median_days_to_close, p90_days_to_close, closed_request_share,
    late_closed_request_share,
    if(median_days_to_close IS NULL, NULL, rank() OVER (ORDER BY median_days_to_close DESC))::INT
        AS median_rank,
    if(p90_days_to_close IS NULL, NULL, rank() OVER (ORDER BY p90_days_to_close DESC))::INT
        AS p90_rank,
    (rank() OVER (ORDER BY closed_request_share DESC))::INT AS closed_share_rank
FROM agency_mart
