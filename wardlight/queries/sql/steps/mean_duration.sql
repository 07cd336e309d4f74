SELECT borough, avg_days_to_close
FROM (SELECT borough_trim AS borough, {measures} FROM requests GROUP BY 1)
