-- needs: trip_ends, trip_totals
SELECT floor(128 * origin.latitude)::INT AS origin_y, floor(128 * origin.longitude)::INT AS origin_x,
    floor(128 * destination.latitude)::INT AS destination_y, floor(128 * destination.longitude)::INT AS destination_x,
    label, count(*) AS trips, count(DISTINCT user_id) AS users,
    avg(total_distance_km) AS avg_trip_km, avg(total_duration_h) AS avg_trip_duration_h
FROM trip_totals
JOIN trip_ends USING (label_id, label)
GROUP BY ALL
