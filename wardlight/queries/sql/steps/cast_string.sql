SELECT unique_key, created_day::TEXT AS grain_value FROM requests
