WITH
fields AS (
    SELECT origin, unique_key, ingested_at, [{source_columns}] AS cells FROM newest_by_origin
),
pairs AS (
    SELECT unnest(range(1, 22)) AS place, unnest(a.cells) AS before, unnest(b.cells) AS after
    FROM fields a JOIN fields b USING (unique_key)
    WHERE a.origin = 'requests' AND b.origin = 'updates'
        AND '+' || b.ingested_at > coalesce('+' || a.ingested_at, '')
)
SELECT
    names[range] AS column_name,
    count(place) AS compared_count,
    count(after) FILTER (before IS NULL) AS filled_count,
    count(before) FILTER (after IS NULL) AS cleared_count,
    count(*) FILTER (before != after) AS altered_count
FROM raw_names, range(2, 22) LEFT JOIN pairs ON place = range
GROUP BY 1
