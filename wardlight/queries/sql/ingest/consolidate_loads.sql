WITH
records AS (
    SELECT unnest(json_extract(json, '$[*]')) AS record
    FROM run_steps
    WHERE extract_id IN (SELECT extract_id FROM run_steps WHERE ending = 'complete')
),
fetched AS (
    SELECT unnest(json_transform(
        record, '{"unique_key": "TEXT", "created_date": "TEXT", "closed_date": "TEXT"}'
    ))
    FROM records
),
loaded AS (
    SELECT origin, unique_key, created, is_closed
    FROM typed
    WHERE accepted OR origin = 'requests' AND year(created) = 2025
    UNION ALL
    SELECT
        'runs',
        unique_key,
        CASE WHEN created_date NOT LIKE '0000%' AND regexp_full_match(
            created_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        ) THEN try_cast(left(created_date, 26) AS TIMESTAMP) END,
        NOT regexp_full_match(coalesce(closed_date, ''), '[\s\v\x{85}\p{Z}]*')
    FROM fetched
)
SELECT
    date_trunc('month', created)::DATE AS month_start,
    count(*) FILTER (origin = 'requests') AS backfill_rows,
    count(*) FILTER (origin = 'lines') AS file_rows,
    count(*) FILTER (origin = 'runs') AS api_rows,
    count(*) AS raw_rows,
    count(DISTINCT unique_key) AS distinct_unique_keys,
    count(created) AS request_count,
    count(created) FILTER (NOT is_closed) AS open_request_count
FROM loaded
GROUP BY 1
