SELECT unique_key, created_date, created AS created_datetime FROM requests
