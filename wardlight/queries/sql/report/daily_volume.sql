SELECT created_day AS created_date, {volumes} FROM dated GROUP BY 1
