WITH
lacking AS (FROM requests WHERE is_located AND coalesce(incident_zip_trim, '') = ''),
nearest AS (
    SELECT DISTINCT ON (a.lat, a.lon)
        a.lat, a.lon, b.incident_zip_trim AS filled_zip,
        12742000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS distance_m
    FROM lacking a JOIN requests b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE b.is_located AND regexp_full_match(b.incident_zip_trim, '\d{5}') AND distance_m <= 500
    ORDER BY distance_m, filled_zip
)
SELECT unique_key, lat AS latitude, lon AS longitude, filled_zip, distance_m
FROM lacking LEFT JOIN nearest USING (lat, lon)
