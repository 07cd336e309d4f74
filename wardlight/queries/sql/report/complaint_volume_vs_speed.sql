SELECT complaint_type, request_count, median_days_to_close FROM type_mart
