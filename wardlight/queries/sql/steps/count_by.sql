SELECT open_data_channel_type, count(*) AS request_count FROM service_requests GROUP BY 1
