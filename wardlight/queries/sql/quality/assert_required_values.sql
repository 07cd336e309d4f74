SELECT model_name, column_name, unique_key, created_date, agency, complaint_type, ingested_at
FROM (
    SELECT 'raw' AS model_name, 'unique_key' AS column_name, * FROM requests WHERE unique_key ISNULL
    UNION ALL SELECT 'staging', 'unique_key', * FROM requests WHERE unique_key ISNULL
    UNION ALL SELECT 'raw', 'created_date', * FROM requests WHERE created_date ISNULL
    UNION ALL SELECT 'staging', 'created_datetime', * FROM requests WHERE created ISNULL
)
