SELECT
    count(*) AS total_rows,
    count(*) - count(nullif(latitude_trim, '')) AS missing_latitude,
    count(*) - count(nullif(longitude_trim, '')) AS missing_longitude,
    count(latitude) - count(lat) AS unparseable_latitude,
    count(longitude) - count(lon) AS unparseable_longitude,
    count(lat + lon) FILTER (NOT is_located) AS coordinates_outside_bounds
FROM requests
