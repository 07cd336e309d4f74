SELECT
    month_start, borough_tidy AS borough, agency_tidy AS agency,
    complaint_type_tidy AS complaint_type, {volumes},
    (25 * quantile_disc(hours, 0.5) + 3) // 6 / 100 AS median_days_to_close,
    (25 * quantile_disc(hours, 0.9) + 3) // 6 / 100 AS p90_days_to_close
FROM dated
GROUP BY CUBE (month_start, borough_tidy, agency_tidy, complaint_type_tidy)
HAVING request_count > 0
