-- All, closed and open rows of `typed`.
count(*) AS request_count,
count(*) FILTER (is_closed) AS closed_request_count,
count(*) FILTER (NOT is_closed) AS open_request_count
