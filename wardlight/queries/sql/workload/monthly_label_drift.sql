WITH
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY column_name, month_start) AS part
    FROM (
        SELECT
            unnest(['borough', 'agency', 'complaint_type', 'status', 'open_data_channel_type'])
                AS column_name,
            unnest([
                borough_tidy, agency_tidy, complaint_type_tidy, status_tidy,
                open_data_channel_type_tidy
            ]) AS label,
            month_start
        FROM dated
    )
    GROUP BY 1, 2, 3
),
shifted AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM shares)
SELECT
    column_name, month_start,
    sum(abs(coalesce(shares.part, 0) - coalesce(shifted.part, 0))) / 2 AS drift,
    count(*) - count(shifted.part) AS new_labels, count(*) - count(shares.part) AS lost_labels
FROM shares FULL JOIN shifted USING (column_name, label, month_start)
GROUP BY 1, 2
HAVING count(shares.part) > 0 AND count(shifted.part) > 0
