WITH
waits AS (
    SELECT
        agency_tidy, coalesce(hours, date_sub('hour', created_hour, stamp)) AS wait,
        count(*) AS ended, count(hours) AS closures
    FROM newest_overall
    WHERE hours IS NOT NULL OR (NOT is_closed AND stamp >= created)
    GROUP BY 1, 2
),
risks AS (
    SELECT *, closures / sum(ended) OVER (PARTITION BY agency_tidy ORDER BY wait DESC) AS hazard
    FROM waits
)
SELECT
    agency_tidy AS agency, after_days, sum(ended)::BIGINT AS request_count,
    coalesce(sum(closures) FILTER (wait <= 24 * after_days), 0)::BIGINT AS closed_count,
    coalesce(product(1 - hazard) FILTER (wait <= 24 * after_days), 1) AS still_open_share
FROM risks, (VALUES (1), (3), (7), (14), (30), (90)) AS marks (after_days)
GROUP BY 1, 2
