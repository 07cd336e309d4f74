SELECT
    count(*) AS total_rows,
    count(created_date) - count(created) AS unparseable_created_date,
    count(closed_date) - count(closed) AS unparseable_closed_date,
    count(due_date) - count(due) AS unparseable_due_date,
    count(*) FILTER (closed < created) AS closed_before_created,
    count(*) FILTER (due < created) AS due_before_created
FROM requests
