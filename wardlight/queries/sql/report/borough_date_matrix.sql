SELECT * EXCLUDE (total_requests), total_requests
FROM (
    PIVOT (
        SELECT
            month_start, borough_trim AS borough, strftime(created, 'day_%d') AS day,
            count(*) AS requests,
            (sum(count(*)) OVER (PARTITION BY month_start, borough_trim))::BIGINT AS total_requests
        FROM dated
        GROUP BY 1, 2, 3
    ) ON day IN (
        day_01, day_02, day_03, day_04, day_05, day_06, day_07, day_08, day_09, day_10, day_11,
        day_12, day_13, day_14, day_15, day_16, day_17, day_18, day_19, day_20, day_21, day_22,
        day_23, day_24, day_25, day_26, day_27, day_28, day_29, day_30, day_31
    ) USING max(requests)
)
