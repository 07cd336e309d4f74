FROM geography_mart
