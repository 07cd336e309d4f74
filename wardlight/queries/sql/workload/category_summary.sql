SELECT coalesce(category, 'UNCATEGORIZED') AS category, {measures}
FROM dated
LEFT JOIN (
    SELECT
        upper(regexp_replace(complaint_type, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'))
            AS listed_type,
        min(category) AS category
    FROM complaint_categories
    GROUP BY 1
) ON listed_type = upper(complaint_type_trim)
GROUP BY 1
