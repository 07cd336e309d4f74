SELECT
    borough_trim AS borough,
    quantile_disc(days, 0.25) AS p25_days_to_close,
    quantile_disc(days, 0.5) AS median_days_to_close,
    quantile_disc(days, 0.75) AS p75_days_to_close,
    quantile_disc(days, 0.9) AS p90_days_to_close
FROM (SELECT borough_trim, (25 * hours + 3) // 6 / 100 AS days FROM requests)
GROUP BY 1
