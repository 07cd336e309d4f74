FROM service_requests
