WITH
items AS (
    SELECT DISTINCT lat, lon, month_start, complaint_type_trim AS kind
    FROM dated
    WHERE is_located AND complaint_type_trim != ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY kind) AS baskets FROM items)
SELECT
    a.kind AS type_a, b.kind AS type_b, count(*) AS together_count,
    a.baskets AS a_count, b.baskets AS b_count,
    count(*) / a.baskets AS a_to_b_share, count(*) / b.baskets AS b_to_a_share,
    count(*) * (SELECT count(DISTINCT (lat, lon, month_start)) FROM items)
        / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (lat, lon, month_start)
WHERE a.kind < b.kind
GROUP BY a.kind, b.kind, a.baskets, b.baskets
HAVING count(*) >= 3
