-- needs: archive_segments
SELECT user_id, label,
    max(km) AS max_daily_distance_km, min(km) AS min_daily_distance_km, avg(km) AS avg_daily_distance_km,
    max(hours) AS max_daily_duration_h, min(hours) AS min_daily_duration_h, avg(hours) AS avg_daily_duration_h
FROM (SELECT user_id, label, point_date, sum(km) AS km, sum(hours) AS hours FROM archive_segments GROUP BY ALL)
GROUP BY ALL
