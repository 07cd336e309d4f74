SELECT unique_key, created_day AS created_date FROM requests
