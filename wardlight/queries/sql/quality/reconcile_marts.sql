SELECT
    unnest([
        'mart_daily_borough', 'mart_complaint_type', 'mart_agency_performance',
        'mart_daily_geography'
    ]) AS model_name,
    *
FROM mart_gap
