-- The fields that the source publishes, in table order.
unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor,
location_type, incident_zip, city, status, due_date, resolution_description,
resolution_action_updated_date, community_board, council_district, police_precinct, borough,
open_data_channel_type, latitude, longitude
