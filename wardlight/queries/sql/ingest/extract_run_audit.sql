SELECT
    extract_id,
    max(ending) AS outcome,
    count(records) AS page_count,
    coalesce(sum(records), 0)::BIGINT AS record_count,
    count(response_id) FILTER (attempt > 1) AS retry_count,
    2 * count(response_id) FILTER (attempt = 2) + 4 * count(response_id) FILTER (attempt = 3)
        AS wait_seconds,
    CASE WHEN outcome != 'complete' THEN max(page_offset) END AS resume_offset
FROM run_steps
GROUP BY 1
