SELECT agency, agency_name, closed_request_share FROM agency_mart
