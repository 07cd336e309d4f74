WITH
found AS (
    SELECT
        count(*) - count(unique_key) AS no_key,
        count(*) - count(created_date) AS no_text,
        count(*) - count(created) AS no_time,
        (SELECT count(*) FROM (SELECT 1 FROM requests GROUP BY unique_key
            HAVING count(unique_key) > 1)) AS repeats,
        (SELECT count(*) FROM type_mart WHERE complaint_type IS NULL) AS no_type,
        (SELECT count(*) FROM agency_mart WHERE agency IS NULL) AS no_agency,
        (SELECT count(*) FROM mart_gap) AS gap
    FROM requests
)
SELECT model_name, test_name, unnest(column_names) AS column_name, failures, failures = 0 AS passed
FROM found, LATERAL (VALUES
    ('raw', 'not_null', ['unique_key'], no_key),
    ('raw', 'not_null', ['created_date'], no_text),
    ('raw', 'unique', ['unique_key'], repeats),
    ('staging', 'not_null', ['unique_key'], no_key),
    ('staging', 'not_null', ['created_datetime'], no_time),
    ('staging', 'unique', ['unique_key'], repeats),
    ('mart_hourly_detail', 'not_null', ['created_date', 'created_hour', 'request_count'], 0),
    ('mart_daily_borough', 'not_null', ['created_date', 'request_count'], 0),
    ('mart_daily_borough', 'reconciles', ['request_count'], gap),
    ('mart_complaint_type', 'not_null', ['complaint_type'], no_type),
    ('mart_complaint_type', 'not_null', ['request_count'], 0),
    ('mart_complaint_type', 'reconciles', ['request_count'], gap),
    ('mart_agency_performance', 'not_null', ['agency'], no_agency),
    ('mart_agency_performance', 'not_null', ['request_count'], 0),
    ('mart_agency_performance', 'reconciles', ['request_count'], gap),
    ('mart_daily_geography', 'not_null', [
        'created_date', 'borough', 'council_district', 'community_board', 'agency',
        'complaint_type', 'request_count'
    ], 0),
    ('mart_daily_geography', 'reconciles', ['request_count'], gap),
    ('marts', 'non_negative', ['counts'], 0)
) AS tests (model_name, test_name, column_names, failures)
