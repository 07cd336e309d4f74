SELECT
    agency_tidy AS agency,
    CASE WHEN waited < 7 THEN '0-6' WHEN waited < 30 THEN '7-29' WHEN waited < 90 THEN '30-89'
        ELSE '90+' END AS age_band,
    count(*) AS open_request_count,
    count(*) FILTER (due < '2026-01-01') AS overdue_count,
    first(unique_key ORDER BY created, unique_key) AS oldest_key
FROM (SELECT *, date_sub('day', created, TIMESTAMP '2026-01-01') AS waited FROM newest_overall)
WHERE NOT is_closed AND created < '2026-01-01'
GROUP BY 1, 2
