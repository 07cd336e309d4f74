SELECT created_day AS created_date, borough_trim AS borough, {measures}
FROM newest_overall
WHERE created IS NOT NULL
GROUP BY 1, 2
