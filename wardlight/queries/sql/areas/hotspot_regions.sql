WITH RECURSIVE
busy AS (
    SELECT
        agency_tidy AS agency, floor(lat * 256)::INT AS cell_y, floor(lon * 256)::INT AS cell_x,
        count(*) AS request_count
    FROM requests
    WHERE is_located
    GROUP BY 1, 2, 3
    QUALIFY request_count >= 2 * avg(request_count) OVER (PARTITION BY agency_tidy)
),
regions (agency, cell_y, cell_x, region) USING KEY (agency, cell_y, cell_x) AS (
    SELECT agency, cell_y, cell_x, [cell_y, cell_x] FROM busy
    UNION ALL
    SELECT b.agency, b.cell_y, b.cell_x, min(a.region)
    FROM regions a JOIN recurring.regions b USING (agency)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1 AND a.region < b.region
    GROUP BY 1, 2, 3
)
SELECT
    busy.*, region[1] AS region_y, region[2] AS region_x, count(*) OVER whole AS region_cells,
    (sum(request_count) OVER whole)::BIGINT AS region_requests
FROM busy JOIN regions USING (agency, cell_y, cell_x)
WINDOW whole AS (PARTITION BY agency, region)
