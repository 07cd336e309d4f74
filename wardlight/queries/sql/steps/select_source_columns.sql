SELECT {source_columns} FROM service_requests
