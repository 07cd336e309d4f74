SELECT
    agency, agency_name, COLUMNS('_count$'), COLUMNS('_to_close$'), request_share,
    closed_request_share, late_closed_request_share
FROM agency_mart
