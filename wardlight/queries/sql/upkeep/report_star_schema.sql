WITH
loads AS (SELECT 1 AS load_no, * FROM newest_request UNION ALL SELECT 2, * FROM newest_overall),
members AS (
    SELECT
        dimension,
        if(dimension = 'geography', borough_tidy, NULL) AS borough,
        if(dimension = 'geography', council_district_tidy, NULL) AS council_district,
        if(dimension = 'geography', community_board_tidy, NULL) AS community_board,
        if(dimension = 'agency', agency_tidy, NULL) AS agency,
        if(dimension = 'agency', agency_name_tidy, NULL) AS agency_name,
        if(dimension = 'complaint', complaint_type_tidy, NULL) AS complaint_type,
        min(load_no) AS first_load,
        count(*) FILTER (load_no = 2) AS request_count,
        count(*) FILTER (load_no = 2 AND NOT is_closed) AS open_request_count
    FROM (SELECT *, unnest(['geography', 'agency', 'complaint']) AS dimension FROM loads)
    WHERE created IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT *, row_number() OVER (
    PARTITION BY dimension
    ORDER BY
        first_load, borough, council_district, community_board, agency, agency_name, complaint_type
) AS member_id
FROM members
