SELECT complaint_type, open_request_count FROM type_mart ORDER BY 2 DESC, 1 LIMIT 15
