-- needs: trip_totals, versioned_segments
SELECT user_id, label, count(*) AS number_of_trips,
    min(km) AS min_trip_km, max(km) AS max_trip_km, avg(km) AS avg_trip_km,
    max(hours) AS max_trip_duration_h, min(hours) AS min_trip_duration_h, avg(hours) AS avg_trip_duration_h,
    (SELECT count(*) FROM trip_totals t WHERE t.user_id = e.user_id AND t.label = e.label) AS previous_trips
FROM (
    SELECT user_id, label, label_id, sum(km) AS km, sum(hours) AS hours
    FROM versioned_segments
    WHERE version = 'edited'
    GROUP BY ALL
) e
GROUP BY user_id, label
