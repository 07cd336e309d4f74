SELECT {source_columns}, '2026-01-01T00:00:00+00:00' AS ingested_at FROM service_requests
