SELECT * EXCLUDE (p90_days_to_close) FROM hourly_mart
