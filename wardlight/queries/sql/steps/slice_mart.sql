FROM geography_mart
WHERE year(created_date) = 2025 AND borough IN ('ALDERWYCK', 'CORVANE') AND agency = 'QHW'
