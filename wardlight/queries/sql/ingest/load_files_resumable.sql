SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_lines,
    count(reason) AS bad_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
    if(bad_lines > 0, 'rejected', 'loaded') AS outcome,
    if(bad_lines > 0, 0, count(*) FILTER (NOT is_blank)) AS loaded_rows
FROM judged_lines
GROUP BY 1
