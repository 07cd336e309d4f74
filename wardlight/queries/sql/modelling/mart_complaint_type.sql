SELECT
    complaint_type, COLUMNS('_count$'), COLUMNS('_to_close$'), request_share,
    closed_request_share, late_closed_request_share
FROM type_mart
