SELECT * EXCLUDE (origin) FROM staged_rows WHERE origin = 'lines'
