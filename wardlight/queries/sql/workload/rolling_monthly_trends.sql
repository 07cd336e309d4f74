SELECT
    kind AS complaint_type, shown AS month_start,
    count(*) FILTER (dated.month_start = shown) AS request_count,
    request_count / nullif(count(*) FILTER (dated.month_start = shown - INTERVAL 1 MONTH), 0) - 1
        AS change_share,
    count(created) AS rolling_count,
    quantile_disc(hours, 0.5) / 24 AS rolling_median_days
FROM (SELECT DISTINCT complaint_type_tidy AS kind, make_date(2025, range, 1) AS shown
    FROM dated, range(1, 13))
LEFT JOIN dated
    ON complaint_type_tidy = kind AND dated.month_start BETWEEN shown - INTERVAL 2 MONTH AND shown
GROUP BY 1, 2
