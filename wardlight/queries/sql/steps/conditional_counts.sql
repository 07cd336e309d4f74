SELECT status, COLUMNS('_count$') FROM (SELECT status, {measures} FROM requests GROUP BY 1)
