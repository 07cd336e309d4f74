WITH changes AS (
    FROM observations
    QUALIFY [status, agency, closed_date] IS DISTINCT FROM
        lag([status, agency, closed_date]) OVER (PARTITION BY unique_key ORDER BY ingested_at)
)
SELECT
    unique_key, (row_number() OVER in_time)::INT AS version_no, status, agency, closed_date,
    ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY unique_key ORDER BY ingested_at)
