WITH
gaps AS (
    SELECT lat, lon, complaint_type_tidy AS kind, created,
        created - lag(created) OVER (PARTITION BY lat, lon, kind ORDER BY created) AS gap
    FROM dated
    WHERE is_located
),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE)
        OVER (PARTITION BY lat, lon, kind ORDER BY created) AS run
    FROM gaps
)
SELECT
    lat AS latitude, lon AS longitude, kind AS complaint_type, min(created) AS first_created,
    max(created) AS last_created, count(*) AS request_count
FROM runs
GROUP BY lat, lon, kind, run
HAVING request_count >= 3
