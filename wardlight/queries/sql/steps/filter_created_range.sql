SELECT {source_columns}, ingested_at FROM dated WHERE year(created) = 2025
