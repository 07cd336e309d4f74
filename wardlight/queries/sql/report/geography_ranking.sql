SELECT
    area_type, area_code, {volumes},
    (rank() OVER (PARTITION BY area_type ORDER BY count(*) DESC))::INT AS area_rank
FROM (
    SELECT
        is_closed,
        unnest(['borough', 'council_district', 'community_board']) AS area_type,
        unnest([borough_tidy, council_district_tidy, community_board_tidy]) AS area_code
    FROM dated
    WHERE year(created) = 2025 AND agency_tidy IN ('QHW', 'TSB', 'LPO')
)
GROUP BY 1, 2
