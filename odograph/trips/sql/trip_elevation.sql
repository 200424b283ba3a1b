-- needs: valid_feed, clean_labels
SELECT label_id, user_id, label, 0.3048 * sum(greatest(rise, 0)) AS climb_m,
    0.3048 * sum(greatest(-rise, 0)) AS descent_m,
    0.3048 * min(altitude_ft) AS lowest_m, 0.3048 * max(altitude_ft) AS highest_m
FROM (
    SELECT l.*, altitude_ft, altitude_ft - lag(altitude_ft) OVER trip AS rise
    FROM valid_feed p
    JOIN clean_labels l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time
    WHERE isfinite(altitude_ft) AND altitude_ft <> -777
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude, altitude_ft)
)
GROUP BY ALL
