-- needs: trip_segments
SELECT user_id, label, label_id, sum(dist_part_km) AS total_distance_km, sum(time_part_h) AS total_duration_h
FROM trip_segments
GROUP BY ALL
