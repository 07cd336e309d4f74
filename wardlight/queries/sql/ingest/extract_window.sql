SELECT {source_columns}, '2025-02-01T00:00:00+00:00' AS ingested_at
FROM dated
WHERE month_start = DATE '2025-01-01'
