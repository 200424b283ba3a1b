-- needs: clean_points, clean_labels, scan_points, archive_labels, travel_cube, longest_trips, heatmap_tiles
WITH personal AS (
    SELECT 'clean_points' AS table_name, user_id, NULL::DOUBLE AS measure FROM clean_points
    UNION ALL SELECT 'clean_labels', user_id, NULL FROM clean_labels
    UNION ALL SELECT 'scan_points', user_id, NULL FROM scan_points
    UNION ALL SELECT 'scan_labels', user_id, NULL FROM archive_labels
    UNION ALL SELECT 'trip_totals', user_id, total_distance_km FROM trip_totals
    UNION ALL SELECT 'daily_totals', user_id, daily_distance_km FROM daily_totals
), stored AS (
    SELECT table_name, measure FROM personal
    UNION ALL SELECT 'travel_cube', users FROM travel_cube
    UNION ALL SELECT 'longest_trips', total_distance_km FROM longest_trips
    UNION ALL SELECT 'heatmap_tiles', users FROM heatmap_tiles
), remaining AS (
    SELECT table_name, measure FROM personal ANTI JOIN erasure_requests USING (user_id)
    UNION ALL
    SELECT 'travel_cube', count(DISTINCT user_id)
    FROM daily_totals ANTI JOIN erasure_requests USING (user_id)
    GROUP BY CUBE (user_id, label, date_trunc('month', point_date))
    HAVING count(*) > 0
    UNION ALL
    SELECT 'longest_trips', total_distance_km
    FROM trip_totals ANTI JOIN erasure_requests USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY round(total_distance_km * 1000) DESC, label_id) <= 10
    UNION ALL
    SELECT 'heatmap_tiles', count(DISTINCT user_id)
    FROM (SELECT *, 2 ^ unnest([4, 8, 12, 16]) AS tiles FROM clean_points ANTI JOIN erasure_requests USING (user_id))
    WHERE latitude BETWEEN -85 AND 85
    GROUP BY tiles, least(floor(tiles * (longitude + 180) / 360), tiles - 1),
        floor(tiles * (1 - asinh(tan(radians(latitude))) / pi()) / 2)
), names AS (
    SELECT unnest(['clean_points', 'clean_labels', 'scan_points', 'scan_labels']) AS table_name, NULL::DOUBLE AS zero
    UNION ALL SELECT unnest(['trip_totals', 'daily_totals', 'travel_cube', 'longest_trips', 'heatmap_tiles']), 0
)
SELECT table_name, coalesce(s.size, 0) AS rows_before, coalesce(r.size, 0) AS rows_after,
    coalesce(s.total, zero) AS total_before, coalesce(r.total, zero) AS total_after
FROM names
LEFT JOIN (SELECT table_name, count(*) AS size, sum(measure) AS total FROM stored GROUP BY ALL) s USING (table_name)
LEFT JOIN (SELECT table_name, count(*) AS size, sum(measure) AS total FROM remaining GROUP BY ALL) r USING (table_name)
