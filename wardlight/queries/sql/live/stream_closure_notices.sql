SELECT DISTINCT unique_key, a.stamp AS seen_open_at, b.stamp AS seen_closed_at
FROM versions a JOIN versions b USING (unique_key)
WHERE a.origin = 'requests' AND NOT a.is_closed AND b.origin = 'updates' AND b.is_closed
    AND b.stamp > a.stamp AND b.stamp <= a.stamp + INTERVAL 720 HOUR
