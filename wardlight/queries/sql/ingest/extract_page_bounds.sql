SELECT
    position // 1000 * 1000 AS page_offset,
    count(*) AS row_count,
    first(created ORDER BY position) AS first_created,
    first(unique_key ORDER BY position) AS first_key,
    last(created ORDER BY position) AS last_created,
    last(unique_key ORDER BY position) AS last_key
FROM (
    SELECT created, unique_key, row_number() OVER (ORDER BY created, unique_key) - 1 AS position
    FROM dated
    WHERE year(created) = 2025
)
GROUP BY 1
