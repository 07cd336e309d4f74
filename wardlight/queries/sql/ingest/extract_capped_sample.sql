SELECT {source_columns}, '2026-01-01T00:00:00+00:00' AS ingested_at
FROM dated
WHERE year(created) = 2025
ORDER BY created, {source_columns}
LIMIT 1000
