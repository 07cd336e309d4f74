SELECT cutoff_date, agency_tidy AS agency, {volumes}
FROM (
    FROM (SELECT (DATE '2025-01-01' + to_months(range))::DATE AS cutoff_date FROM range(1, 13))
    JOIN versions ON stamp < cutoff_date
    QUALIFY age = min(age) OVER (PARTITION BY cutoff_date, unique_key)
)
GROUP BY 1, 2
