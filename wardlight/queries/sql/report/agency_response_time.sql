SELECT agency, agency_name, median_days_to_close, p90_days_to_close FROM agency_mart
