FROM staged WHERE created_datetime IS NULL
