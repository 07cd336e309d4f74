WITH
edges AS (
    SELECT *, b.lon - a.lon AS run, b.lat - a.lat AS rise
    FROM (
        SELECT ring_id, area_type, area_code, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM area_boundaries
        WHERE len(ring) >= 4 AND len([1 FOR v IN ring IF isfinite(v.lat + v.lon)]) = len(ring)
    )
),
rated AS (
    SELECT area_type, area_code, 10000 * count(created) / population AS rate
    FROM latest_profiles
    SEMI JOIN edges USING (area_type, area_code)
    LEFT JOIN (
        SELECT
            unnest(['community_board', 'council_district']) AS area_type,
            unnest([community_board_tidy, council_district_tidy]) AS area_code, created
        FROM dated
    ) USING (area_type, area_code)
    WHERE area_type IN ('community_board', 'council_district') AND population > 0
    GROUP BY area_type, area_code, population
),
scored AS (
    SELECT
        *, avg(rate) OVER peers AS mean,
        CASE WHEN min(rate) OVER peers < max(rate) OVER peers
            THEN (rate - avg(rate) OVER peers) / stddev_pop(rate) OVER peers END AS z
    FROM rated
    WINDOW peers AS (PARTITION BY area_type)
),
-- Every edge f of one area, as seen from the start of every edge e of another.
compared AS (
    SELECT
        area_type, e.area_code AS one, f.area_code AS other, e.ring_id, f, e.run, e.rise,
        f.a.lon - e.a.lon AS x, f.a.lat - e.a.lat AS y,
        nullif(e.run * f.rise - e.rise * f.run, 0) AS turn,
        (x * f.rise - y * f.run) / turn BETWEEN 0 AND 1
            AND (x * e.rise - y * e.run) / turn BETWEEN 0 AND 1 AND abs(turn) > 1e-14 AS crosses,
        greatest(0, least(1, (x * e.run + y * e.rise) / nullif(e.run ^ 2 + e.rise ^ 2, 0)))
            AS along,
        (e.a.lat <= f.a.lat) != (e.b.lat <= f.a.lat) AND x < y * e.run / e.rise AS to_the_east
    FROM edges e JOIN edges f USING (area_type)
    WHERE e.area_code != f.area_code
),
touching AS (
    SELECT area_type, one, other
    FROM compared
    GROUP BY area_type, one, other, ring_id, f
    HAVING bool_or(crosses) OR count(*) FILTER (to_the_east) % 2 = 1
        OR min(sqrt((x - along * run) ^ 2 + (y - along * rise) ^ 2)) <= 1e-6
),
around AS (
    SELECT area_type, one AS area_code, count(*) AS n, avg(rate) AS near_rate, avg(z) AS near_z
    FROM (FROM touching UNION SELECT area_type, other, one FROM touching)
    JOIN scored USING (area_type)
    WHERE other = scored.area_code
    GROUP BY area_type, one
)
SELECT
    area_type, area_code, rate AS requests_per_10k, coalesce(n, 0) AS neighbour_count,
    near_rate AS neighbour_rate, z * near_z AS local_moran,
    CASE WHEN local_moran IS NOT NULL
        THEN if(rate > mean, 'high', 'low') || if(near_rate > mean, '-high', '-low') END AS pattern
FROM scored LEFT JOIN around USING (area_type, area_code)
