-- needs: trip_totals
SELECT user_id, label, count(*) AS number_of_trips,
    min(total_distance_km) AS min_trip_km, max(total_distance_km) AS max_trip_km, avg(total_distance_km) AS avg_trip_km,
    max(total_duration_h) AS max_trip_duration_h, min(total_duration_h) AS min_trip_duration_h,
    avg(total_duration_h) AS avg_trip_duration_h
FROM trip_totals
GROUP BY ALL
