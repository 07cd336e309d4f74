WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count,
        upper(trim(regexp_replace(spelling, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS folded
    FROM (
        SELECT
            unnest(['agency', 'agency_name', 'complaint_type', 'status', 'borough', 'city'])
                AS column_name,
            unnest([agency, agency_name, complaint_type, status, borough, city]) AS spelling
        FROM service_requests
    )
    GROUP BY 1, 2
)
SELECT column_name, spelling, row_count,
    first_value(spelling) OVER (variants ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
WHERE folded != ''
WINDOW variants AS (PARTITION BY column_name, folded)
QUALIFY count(*) OVER variants > 1
