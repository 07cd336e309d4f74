SELECT unique_key, count(unique_key) AS row_count FROM staged GROUP BY 1 HAVING row_count > 1
