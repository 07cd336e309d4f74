SELECT
    agency,
    min(unique_key) AS min_unique_key, max(unique_key) AS max_unique_key,
    min(created_datetime) AS min_created_datetime, max(created_datetime) AS max_created_datetime,
    min(days_to_close) AS min_days_to_close, max(days_to_close) AS max_days_to_close
FROM staged
GROUP BY 1
