SELECT unique_key, latitude, lat AS degrees FROM requests
