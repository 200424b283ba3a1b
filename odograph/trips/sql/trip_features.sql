-- needs: trip_segments, unit_vectors
WITH steps AS (
    SELECT label_id, label, recorded_at, time_part_h AS hours, a.v AS start_v, b.v AS end_v,
        12742 * asin(least(list_distance(a.v, b.v) / 2, 1)) AS km,
        degrees(atan2(
            sin(radians(b.longitude - a.longitude)) * cos(radians(b.latitude)),
            cos(radians(a.latitude)) * sin(radians(b.latitude))
                - sin(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude - a.longitude))
        )) AS bearing
    FROM trip_segments s
    JOIN unit_vectors a ON a.latitude = s.latitude AND a.longitude = s.longitude
    JOIN unit_vectors b ON b.latitude = next_latitude AND b.longitude = next_longitude
    WHERE time_part_h > 0
), changes AS (
    SELECT *, abs(bearing - lag(bearing) OVER trip) AS angle,
        abs(km / hours - lag(km / hours) OVER trip) / date_diff('second', lag(recorded_at) OVER trip, recorded_at)
            AS acceleration
    FROM steps
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at)
)
SELECT label_id, label, count(*) AS segments, sum(km) / sum(hours) AS mean_speed_kmh, max(km / hours) AS max_speed_kmh,
    sum(if(km / hours < 3, hours, 0)) / sum(hours) AS slow_share, max(acceleration) AS max_acceleration,
    count(*) FILTER (angle > 30 AND angle < 330) AS turns,
    12742 * asin(least(list_distance(arg_min(start_v, recorded_at), arg_max(end_v, recorded_at)) / 2, 1)) AS straight_km
FROM changes
GROUP BY ALL
