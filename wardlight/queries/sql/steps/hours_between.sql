SELECT
    unique_key, created AS created_datetime, closed AS closed_datetime,
    date_sub('hour', created_hour, date_trunc('hour', closed)) AS hours
FROM requests
