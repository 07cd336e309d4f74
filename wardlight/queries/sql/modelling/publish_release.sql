WITH
bad AS (SELECT count(DISTINCT file_name) AS files FROM judged_lines WHERE reason IS NOT NULL),
attempts AS (
    SELECT 1 AS attempt_no, 'requests' AS origin, 0::BIGINT AS bad_files
    UNION ALL SELECT 2, if(files = 0, 'lines', 'requests'), files FROM bad
    UNION ALL SELECT 3, 'lines', 0
),
delivered AS (SELECT *, true AS is_row FROM typed WHERE origin = 'requests' OR accepted)
SELECT
    attempt_no, bad_files = 0 AS succeeded, bad_files, count(created) AS request_count,
    unnest([
        'raw', 'mart_hourly_detail', 'mart_daily_borough', 'mart_complaint_type',
        'mart_agency_performance', 'mart_daily_geography'
    ]) AS model_name,
    unnest([
        count(is_row),
        count(DISTINCT (created_hour, borough_trim, agency, agency_name, complaint_type, status))
            FILTER (created IS NOT NULL),
        count(DISTINCT (created_day, borough_trim)) FILTER (created IS NOT NULL),
        count(DISTINCT [complaint_type]) FILTER (created IS NOT NULL),
        count(DISTINCT [agency, agency_name]) FILTER (created IS NOT NULL),
        count(DISTINCT (
            created_day, borough_tidy, council_district_tidy, community_board_tidy, agency_tidy,
            agency_name_tidy, complaint_type_tidy
        )) FILTER (created IS NOT NULL)
    ]) AS row_count
FROM attempts LEFT JOIN delivered USING (origin)
GROUP BY attempt_no, bad_files
