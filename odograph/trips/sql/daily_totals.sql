-- needs: trip_segments
SELECT user_id, label, point_date, sum(dist_part_km) AS daily_distance_km, sum(time_part_h) AS daily_duration_h
FROM trip_segments
GROUP BY ALL
