-- needs: trip_totals
SELECT label_id, user_id, label, total_distance_km / total_duration_h AS speed_kmh,
    median(total_distance_km / total_duration_h) OVER (PARTITION BY label) AS median_kmh,
    CASE WHEN speed_kmh > 3 * median_kmh THEN 'too_fast' WHEN speed_kmh < median_kmh / 3 THEN 'too_slow' END AS verdict
FROM trip_totals
WHERE total_duration_h > 0
QUALIFY verdict IS NOT NULL
