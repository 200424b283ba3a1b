-- needs: trip_segments
SELECT label, isodow(clock_hour)::INT AS weekday_no, hour(clock_hour)::INT AS hour_of_day,
    sum(if(time_part_h = 0, dist_part_km, dist_part_km * hours / time_part_h)) AS distance_km, sum(hours) AS duration_h
FROM (
    SELECT *, date_diff(
        'second', greatest(recorded_at, clock_hour), least(next_recorded_at, clock_hour + INTERVAL 1 HOUR)
    ) / 3600 AS hours
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', recorded_at), next_recorded_at, INTERVAL 1 HOUR))
            AS clock_hour
        FROM trip_segments
    )
)
WHERE hours > 0 OR time_part_h = 0
GROUP BY ALL
