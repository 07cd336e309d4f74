SELECT unique_key, created_hour FROM requests
