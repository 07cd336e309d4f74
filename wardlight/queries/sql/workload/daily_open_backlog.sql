SELECT
    agency_tidy AS agency, calendar_date,
    count(*) FILTER (created_day = calendar_date) AS opened_count,
    count(*) FILTER (closed::DATE = calendar_date) AS closed_count,
    count(*) FILTER (created_day <= calendar_date AND coalesce(closed::DATE > calendar_date, true))
        AS backlog_count
FROM newest_overall, (SELECT DATE '2025-01-01' + range::INT AS calendar_date FROM range(365))
WHERE created IS NOT NULL AND (NOT is_closed OR hours IS NOT NULL)
GROUP BY 1, 2
