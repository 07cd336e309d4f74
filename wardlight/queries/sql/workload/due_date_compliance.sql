SELECT
    agency_tidy AS agency, date_trunc('month', due)::DATE AS due_month, count(*) AS due_count,
    count(*) FILTER (closed <= due) AS on_time_count,
    count(*) FILTER (closed > due) AS late_count,
    count(*) FILTER (NOT is_closed) AS still_open_count,
    count(*) FILTER (is_closed AND closed IS NULL) AS unknown_count,
    on_time_count / nullif(due_count - unknown_count, 0) AS on_time_share
FROM newest_overall
WHERE due < '2026-01-01'
GROUP BY 1, 2
