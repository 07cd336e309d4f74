SELECT
    borough,
    count(DISTINCT incident_zip) AS incident_zip_count,
    count(DISTINCT police_precinct) AS police_precinct_count
FROM staged
GROUP BY 1
