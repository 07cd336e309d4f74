SELECT DISTINCT ON (unique_key) unique_key, other_key AS original_key, gap_seconds, distance_m
FROM report_pairs
ORDER BY other_created, other_key
