SELECT
    complaint_type,
    count(*) FILTER (NOT is_closed) / nullif(count(*) FILTER (is_closed), 0) AS open_per_closed
FROM requests
GROUP BY 1
