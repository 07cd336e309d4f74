SELECT
    count(*) AS total_rows,
    min(created) AS min_created_datetime,
    max(created) AS max_created_datetime,
    count(*) - count(created_date) AS rows_missing_created_date,
    count(created_date) - count(created) AS unparseable_created_date
FROM requests
