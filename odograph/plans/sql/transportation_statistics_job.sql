-- needs: archive_segments
SELECT user_id, label, count(*) AS number_of_trips,
    min(km) AS min_trip_km, max(km) AS max_trip_km, avg(km) AS avg_trip_km,
    max(hours) AS max_trip_duration_h, min(hours) AS min_trip_duration_h, avg(hours) AS avg_trip_duration_h
FROM (SELECT user_id, label, label_id, sum(km) AS km, sum(hours) AS hours FROM archive_segments GROUP BY ALL)
GROUP BY ALL
