SELECT unique_key, created_datetime, closed_datetime FROM staged WHERE days_to_close IS NOT NULL
