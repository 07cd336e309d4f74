SELECT
    column_name,
    replace(column_type, 'VARCHAR', 'STRING') AS data_type,
    "null" AS is_nullable,
    row_number() OVER () AS ordinal_position
FROM (DESCRIBE service_requests)
