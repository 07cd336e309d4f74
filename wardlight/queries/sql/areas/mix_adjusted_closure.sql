SELECT
    column_name, label, count(*) AS request_count, avg(hours) / 24 AS observed_days,
    avg(usual) / 24 AS expected_days, observed_days / nullif(expected_days, 0) AS delay_ratio
FROM (
    SELECT
        unnest(['agency', 'borough', 'community_board']) AS column_name,
        unnest([agency_tidy, borough_tidy, community_board_tidy]) AS label,
        hours, avg(hours) OVER (PARTITION BY complaint_type_tidy) AS usual
    FROM requests
    WHERE hours IS NOT NULL
)
GROUP BY 1, 2
