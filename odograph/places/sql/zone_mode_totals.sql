-- needs: trip_segments, zone_positions
SELECT zone_id, label, zone_name, sum(dist_part_km) AS distance_km, sum(time_part_h) AS duration_h,
    count(DISTINCT label_id) AS trips, count(DISTINCT user_id) AS users
FROM trip_segments
JOIN zone_positions USING (latitude, longitude)
JOIN zones USING (zone_id)
GROUP BY ALL
