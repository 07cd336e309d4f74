WITH
loaded AS (FROM typed WHERE origin = 'lines' AND accepted),
files AS (SELECT count(reason) = 0 AS accepted FROM judged_lines GROUP BY file_name),
mart AS (SELECT {measures} FROM loaded WHERE created IS NOT NULL GROUP BY created_day, borough_trim)
SELECT
    (SELECT count(*) FROM files WHERE accepted) AS files_loaded,
    (SELECT count(*) FROM files WHERE NOT accepted) AS files_rejected,
    count(*) AS raw_rows,
    count(created) AS total_requests,
    count(created) FILTER (is_closed) AS closed_requests,
    count(created) FILTER (NOT is_closed) AS open_requests,
    closed_requests / nullif(total_requests, 0) AS closure_rate,
    (SELECT avg(median_days_to_close) FROM mart) AS avg_median_days_to_close,
    (
        2 * (count(unique_key) < count(*))::INT
        + 2 * (count(DISTINCT unique_key) < count(unique_key))::INT
        + (count(created_date) < count(*))::INT
        + (count(created) < count(*))::INT
        + 4 * (count(created) BETWEEN 1 AND count(*) - 1)::INT
        + (count(created) FILTER (complaint_type IS NULL) > 0)::INT
        + (count(created) FILTER (agency IS NULL) > 0)::INT
    )::BIGINT AS failed_assertions
FROM loaded
