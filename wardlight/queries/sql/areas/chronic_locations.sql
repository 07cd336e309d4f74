WITH
numbered AS (
    SELECT *, year(created) * 12 + month(created)
        - dense_rank() OVER (PARTITION BY lat, lon, complaint_type_tidy ORDER BY month_start) AS run
    FROM dated
    WHERE is_located
),
runs AS (
    SELECT
        lat, lon, complaint_type_tidy, count(*) AS reported, count(DISTINCT month_start) AS months,
        min(created) AS earliest, max(created) AS latest
    FROM numbered
    GROUP BY lat, lon, complaint_type_tidy, run
)
SELECT
    lat AS latitude, lon AS longitude, complaint_type_tidy AS complaint_type,
    sum(reported)::BIGINT AS request_count, sum(months)::BIGINT AS active_months,
    max(months) AS longest_streak, min(earliest) AS first_created, max(latest) AS last_created
FROM runs
GROUP BY 1, 2, 3
HAVING longest_streak >= 3
