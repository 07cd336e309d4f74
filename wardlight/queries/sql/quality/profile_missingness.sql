SELECT
    count(*) AS total_rows,
    count(*) - count(nullif(COLUMNS(
        '^(unique_key|c\w+ed_date|agency\w*|complaint_type|descriptor|incident_zip|status|due_date'
        || '|community_board|council_district|borough|\w+itude)_trim$'
    ), '')) AS "missing_\1"
FROM requests
