SELECT created_day AS created_date, complaint_type_tidy AS complaint_type, {volumes}
FROM dated
WHERE borough_tidy = 'ALDERWYCK'
GROUP BY 1, 2
