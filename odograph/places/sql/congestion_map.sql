-- needs: trip_segments
SELECT cell_y, cell_x, hour_of_day, segments, km / hours AS speed_kmh,
    km / hours / nullif(sum(km) OVER cell / sum(hours) OVER cell, 0) AS speed_ratio
FROM (
    SELECT floor(128 * latitude)::INT AS cell_y, floor(128 * longitude)::INT AS cell_x,
        hour(recorded_at)::INT AS hour_of_day, count(*) AS segments, sum(dist_part_km) AS km, sum(time_part_h) AS hours
    FROM trip_segments
    WHERE label IN ('bus', 'car', 'taxi') AND date_diff('second', recorded_at, next_recorded_at) BETWEEN 1 AND 120
    GROUP BY ALL
)
WINDOW cell AS (PARTITION BY cell_y, cell_x)
