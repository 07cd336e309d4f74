SELECT borough, avg(median_days_to_close) AS avg_median_days_to_close FROM borough_mart GROUP BY 1
