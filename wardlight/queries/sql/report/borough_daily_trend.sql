SELECT borough, * EXCLUDE (borough, late_request_count, valid_coordinate_count, avg_days_to_close)
FROM borough_mart
WHERE created_date BETWEEN '2025-01-01' AND '2025-06-30'
    AND borough IN ('ALDERWYCK', 'CORVANE', 'DUNMÈRE')
