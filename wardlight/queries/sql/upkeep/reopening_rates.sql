SELECT
    agency_tidy AS agency,
    count(DISTINCT unique_key) AS closed_count,
    count(DISTINCT unique_key) FILTER (NOT stays_closed) AS reopened_count,
    reopened_count / closed_count AS reopened_share
FROM (
    SELECT *, lead(is_closed) OVER (PARTITION BY unique_key ORDER BY ingested_at) AS stays_closed
    FROM observations
)
WHERE is_closed
GROUP BY 1
