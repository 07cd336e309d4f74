SELECT
    unique_key, month_start, borough_tidy AS borough, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 50) AS weight
FROM newest_request
WHERE created IS NOT NULL
WINDOW stratum AS (PARTITION BY month_start, borough_tidy)
QUALIFY row_number() OVER (stratum ORDER BY sha256(unique_key)) <= 50
