WITH
daily AS (
    SELECT created_day, borough_tidy, complaint_type_tidy, count(*) AS n FROM dated GROUP BY ALL
),
sums AS (
    SELECT today.*, coalesce(sum(past.n), 0) AS total, coalesce(sum(past.n * past.n), 0) AS squares
    FROM daily today LEFT JOIN daily past
        ON past.borough_tidy = today.borough_tidy
        AND past.complaint_type_tidy = today.complaint_type_tidy
        AND past.created_day BETWEEN today.created_day - 28 AND today.created_day - 1
    WHERE today.n >= 5 AND today.created_day >= (SELECT min(created_day) + 28 FROM daily)
    GROUP BY ALL
)
SELECT
    created_day AS created_date, borough_tidy AS borough, complaint_type_tidy AS complaint_type,
    n AS request_count, total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd,
    (n - baseline_mean) / greatest(baseline_sd, 1) AS score
FROM sums
WHERE score > 3 + 1e-12
