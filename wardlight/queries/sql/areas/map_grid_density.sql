SELECT
    cells_per_degree, cell_y, cell_x,
    sum(request_count)::BIGINT AS request_count,
    sum(open_request_count)::BIGINT AS open_request_count,
    first(complaint_type_tidy ORDER BY request_count DESC, complaint_type_tidy)
        AS top_complaint_type
FROM (
    SELECT
        cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
        floor(lon * cells_per_degree)::INT AS cell_x, complaint_type_tidy, {volumes}
    FROM requests, (VALUES (32), (128), (512)) AS levels (cells_per_degree)
    WHERE is_located
    GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2, 3
