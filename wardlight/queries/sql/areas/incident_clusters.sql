WITH RECURSIVE
links AS MATERIALIZED (
    SELECT unnest([unique_key, other_key]) AS a, unnest([other_key, unique_key]) AS b
    FROM report_pairs
),
incidents (unique_key, earliest) USING KEY (unique_key) AS (
    SELECT unique_key, {'created': created, 'key': unique_key} FROM reports
    UNION ALL
    SELECT b, min(changed.earliest)
    FROM incidents changed
    JOIN links ON a = changed.unique_key
    JOIN recurring.incidents known ON b = known.unique_key
    WHERE changed.earliest < known.earliest
    GROUP BY 1
)
SELECT unique_key, earliest.key AS incident_key, count(*) OVER (PARTITION BY earliest) incident_size
FROM incidents
