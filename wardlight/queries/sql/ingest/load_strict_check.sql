SELECT line_id, file_name, line_no, reason, coalesce(stranger, nested) AS field_name
FROM judged_lines
WHERE reason IS NOT NULL
