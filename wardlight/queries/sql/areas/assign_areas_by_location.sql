WITH
edges AS (
    SELECT ring_id, area_type, area_code, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM area_boundaries
    WHERE list_count([corner.lat + corner.lon FOR corner IN ring]) = len(ring)
),
inside AS (
    SELECT lat, lon, area_type, area_code
    FROM (SELECT DISTINCT lat, lon FROM requests WHERE is_located)
    JOIN edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY lat, lon, ring_id, area_type, area_code
    HAVING count(*) % 2 = 1
),
mapped AS (
    SELECT
        lat, lon,
        min(area_code) FILTER (area_type = 'community_board') AS mapped_board,
        min(area_code) FILTER (area_type = 'council_district') AS mapped_district
    FROM inside
    GROUP BY 1, 2
)
SELECT
    unique_key, lat AS latitude, lon AS longitude, mapped_board, mapped_district,
    nullif(community_board_trim, '') = mapped_board AS board_agrees,
    nullif(council_district_trim, '') = mapped_district AS district_agrees
FROM requests LEFT JOIN mapped USING (lat, lon)
WHERE is_located
