WITH asked AS (
    SELECT extract_id, unnest(range(min(start_date), max(end_date), INTERVAL 1 DAY)) AS day
    FROM api_responses
    GROUP BY 1
)
SELECT
    day::DATE AS calendar_date,
    count(DISTINCT extract_id) AS run_count,
    count(DISTINCT extract_id) FILTER (
        extract_id IN (SELECT extract_id FROM run_steps WHERE ending = 'complete')
    ) AS completed_count
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM asked)
LEFT JOIN asked USING (day)
GROUP BY 1
