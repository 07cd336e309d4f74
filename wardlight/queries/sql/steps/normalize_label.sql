SELECT unique_key, borough, borough_trim AS normalized FROM requests
