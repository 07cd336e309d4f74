SELECT unique_key, closed_datetime, due_datetime, is_late FROM staged
