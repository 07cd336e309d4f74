WITH faulted AS (
    SELECT *, CASE
        WHEN created IS NULL THEN 'bad_created_date'
        WHEN agency IS NULL THEN 'missing_agency'
        WHEN complaint_type IS NULL THEN 'missing_complaint_type'
    END AS fault
    FROM versions
    WHERE origin = 'requests'
)
SELECT
    unique_key, created_date, agency, complaint_type, ingested_at,
    coalesce(fault, if(age = min(age) OVER (PARTITION BY unique_key, fault), 'clean', 'superseded'))
        AS verdict
FROM faulted
UNION ALL
SELECT unique_key, created_date, agency, complaint_type, ingested_at, 'missing_key'
FROM requests
WHERE coalesce(unique_key_trim, '') = ''
