SELECT complaint_type, median_days_to_close FROM type_mart ORDER BY 2 DESC, 1 LIMIT 15
