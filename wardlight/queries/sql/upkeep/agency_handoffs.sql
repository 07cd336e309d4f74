SELECT
    from_agency, to_agency, count(*) AS handoff_count, count(DISTINCT unique_key) AS request_count
FROM (
    SELECT
        unique_key,
        upper(regexp_replace(agency_trim, '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS from_agency,
        lead(from_agency) OVER (PARTITION BY unique_key ORDER BY ingested_at) AS to_agency
    FROM observations
    WHERE agency_trim != ''
)
WHERE from_agency != to_agency
GROUP BY 1, 2
