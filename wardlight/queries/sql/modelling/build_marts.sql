SELECT 'mart_hourly_detail' AS model_name, count(*) AS row_count,
    sum(COLUMNS('(request|coordinate)_count$'))::BIGINT FROM hourly_mart
UNION ALL SELECT 'mart_daily_borough', count(*),
    sum(COLUMNS('(request|coordinate)_count$'))::BIGINT FROM borough_mart
UNION ALL SELECT 'mart_complaint_type', count(*),
    sum(COLUMNS('(request|coordinate)_count$'))::BIGINT FROM type_mart
UNION ALL SELECT 'mart_agency_performance', count(*),
    sum(COLUMNS('(request|coordinate)_count$'))::BIGINT FROM agency_mart
UNION ALL SELECT 'mart_daily_geography', count(*),
    sum(COLUMNS('(request|coordinate)_count$'))::BIGINT FROM geography_mart
