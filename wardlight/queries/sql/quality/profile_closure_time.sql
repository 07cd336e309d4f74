SELECT
    count(days) AS closed_records_with_valid_dates,
    min(days) AS min_days_to_close,
    quantile_disc(days, 0.25) AS p25_days_to_close,
    quantile_disc(days, 0.5) AS median_days_to_close,
    quantile_disc(days, 0.75) AS p75_days_to_close,
    quantile_disc(days, 0.9) AS p90_days_to_close,
    max(days) AS max_days_to_close
FROM (SELECT (25 * hours + 3) // 6 / 100 AS days FROM requests)
