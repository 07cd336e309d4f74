SELECT
    complaint_type,
    (20000 * count(*) FILTER (is_located) + count(*)) // (2 * count(*)) / 10000 AS located_share
FROM requests
GROUP BY 1
