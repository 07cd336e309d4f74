SELECT complaint_type, request_count FROM type_mart ORDER BY 2 DESC, 1 LIMIT 15
