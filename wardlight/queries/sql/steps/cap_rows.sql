SELECT {source_columns} FROM requests ORDER BY created, {source_columns} LIMIT 1000
