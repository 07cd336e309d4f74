SELECT {source_columns}, ingested_at, update_count
FROM newest_update
JOIN (SELECT unique_key, count(*) AS update_count FROM request_updates GROUP BY 1)
    USING (unique_key)
