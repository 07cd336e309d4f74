-- The measures of a mart, over rows of `typed`. Ratios are rounded half up, on integers.
count(*) AS request_count,
count(*) FILTER (is_closed) AS closed_request_count,
count(*) FILTER (NOT is_closed) AS open_request_count,
count(*) FILTER (is_late) AS late_request_count,
count(*) FILTER (is_located) AS valid_coordinate_count,
(25 * sum(hours) + 3 * count(hours)) // nullif(6 * count(hours), 0) / 100 AS avg_days_to_close,
(25 * quantile_disc(hours, 0.5) + 3) // 6 / 100 AS median_days_to_close,
(25 * quantile_disc(hours, 0.9) + 3) // 6 / 100 AS p90_days_to_close,
(20000 * closed_request_count + request_count) // (2 * request_count) / 10000
    AS closed_request_share,
(20000 * late_request_count + closed_request_count) // nullif(2 * closed_request_count, 0) / 10000
    AS late_closed_request_share
