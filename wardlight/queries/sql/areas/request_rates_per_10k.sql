WITH placed AS (
    SELECT
        unnest(['borough', 'community_board', 'council_district', 'incident_zip']) AS area_type,
        unnest([borough_tidy, community_board_tidy, council_district_tidy, incident_zip_tidy])
            AS area_code,
        created
    FROM dated
)
SELECT
    area_type, area_code, count(created) AS request_count, survey_year, population,
    CASE WHEN population > 0 THEN 10000 * request_count / population END AS requests_per_10k
FROM placed FULL JOIN latest_profiles USING (area_type, area_code)
WHERE area_type IN ('borough', 'community_board', 'council_district', 'incident_zip')
GROUP BY area_type, area_code, survey_year, population
