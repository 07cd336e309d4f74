SELECT unique_key, status, is_closed FROM staged
