SELECT {source_columns}, ingested_at, version_count
FROM newest_request
JOIN (SELECT unique_key, count(*) AS version_count FROM service_requests GROUP BY 1)
    USING (unique_key)
