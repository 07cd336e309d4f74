SELECT unique_key, created_datetime, closed_datetime, days_to_close FROM staged
