-- needs: daily_totals
SELECT user_id, label,
    max(daily_distance_km) AS max_daily_distance_km, min(daily_distance_km) AS min_daily_distance_km,
    avg(daily_distance_km) AS avg_daily_distance_km, max(daily_duration_h) AS max_daily_duration_h,
    min(daily_duration_h) AS min_daily_duration_h, avg(daily_duration_h) AS avg_daily_duration_h
FROM daily_totals
GROUP BY ALL
