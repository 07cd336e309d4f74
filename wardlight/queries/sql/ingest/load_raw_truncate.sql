FROM loaded_rows
