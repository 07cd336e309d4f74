FROM mart_gap
