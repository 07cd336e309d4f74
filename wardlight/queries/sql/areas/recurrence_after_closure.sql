SELECT
    agency_tidy AS agency, kind AS complaint_type, count(*) AS closed_count,
    count(wait) AS recurred_count, count(wait) / count(*) AS recurrence_share,
    avg(wait) / 3.6e9 AS avg_hours_to_recur
FROM (
    SELECT *, (
        SELECT epoch_us(min(b.created)) - epoch_us(a.closed)
        FROM reports b
        WHERE b.lat = a.lat AND b.lon = a.lon AND b.kind = a.kind
            AND b.created > a.closed AND b.created <= a.closed + INTERVAL 720 HOUR
    ) AS wait
    FROM reports a
    WHERE hours IS NOT NULL
)
GROUP BY 1, 2
