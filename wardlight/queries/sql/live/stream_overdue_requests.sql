SELECT unique_key, agency_tidy AS agency, complaint_type_tidy AS complaint_type, due AS due_datetime
FROM newest_update
WHERE NOT is_closed AND due < (SELECT max(stamp) FROM typed WHERE origin = 'updates')
