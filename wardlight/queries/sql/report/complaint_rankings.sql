SELECT
    ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY score DESC, complaint_type))::INT AS place,
    complaint_type, request_count, open_request_count, median_days_to_close
FROM (
    SELECT 'volume' AS ranking, request_count AS score, * FROM type_mart
    UNION ALL SELECT 'slowest', median_days_to_close, * FROM type_mart
    UNION ALL SELECT 'backlog', open_request_count, * FROM type_mart
)
QUALIFY place <= 15
