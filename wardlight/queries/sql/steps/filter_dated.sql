SELECT unique_key, created AS created_datetime FROM dated
