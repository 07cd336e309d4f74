SELECT
    month_start,
    count(created) AS raw_rows,
    count(DISTINCT unique_key) AS distinct_unique_keys,
    (SELECT count(*) FROM geography_mart mart
        WHERE date_trunc('month', mart.created_date) = month_start) AS mart_rows,
    count(created) AS mart_request_count
FROM (SELECT make_date(2025, range, 1) AS month_start FROM range(1, 13))
LEFT JOIN dated USING (month_start)
GROUP BY 1
