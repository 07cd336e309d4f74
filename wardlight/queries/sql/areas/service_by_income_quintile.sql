WITH
areas AS (
    SELECT
        *,
        (5 * (row_number() OVER (PARTITION BY area_type ORDER BY median_income, area_code) - 1)
            // count(*) OVER (PARTITION BY area_type) + 1)::INT AS quintile
    FROM latest_profiles
    WHERE population > 0 AND median_income IS NOT NULL
        AND area_type IN ('community_board', 'council_district', 'incident_zip')
),
sizes AS (
    SELECT area_type, quintile, count(*) AS area_count, sum(population)::BIGINT AS population
    FROM areas
    GROUP BY 1, 2
),
placed AS (
    SELECT
        unnest(['community_board', 'council_district', 'incident_zip']) AS area_type,
        unnest([community_board_trim, council_district_trim, incident_zip_trim]) AS area_code,
        is_closed, is_late, hours
    FROM dated
)
SELECT
    sizes.*,
    count(is_closed) AS request_count,
    10000 * request_count / sizes.population AS requests_per_10k,
    count(*) FILTER (is_closed) / nullif(request_count, 0) AS closed_request_share,
    count(*) FILTER (is_late) / nullif(count(*) FILTER (is_closed), 0) AS late_closed_request_share,
    quantile_disc(hours, 0.5) / 24 AS median_days_to_close,
    quantile_disc(hours, 0.9) / 24 AS p90_days_to_close
FROM sizes JOIN areas USING (area_type, quintile) LEFT JOIN placed USING (area_type, area_code)
GROUP BY 1, 2, 3, 4
