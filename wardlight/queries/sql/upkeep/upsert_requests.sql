SELECT {source_columns}, ingested_at, CASE
    WHEN origin = 'requests' THEN 'unchanged'
    WHEN unique_key IN (SELECT unique_key FROM newest_request) THEN 'updated'
    ELSE 'inserted'
END AS merge_action
FROM newest_overall
