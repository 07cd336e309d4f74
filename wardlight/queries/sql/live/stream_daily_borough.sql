FROM borough_mart
