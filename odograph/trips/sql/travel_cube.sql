-- needs: daily_totals
SELECT user_id, label, month_start, sum(daily_distance_km) AS distance_km, sum(daily_duration_h) AS duration_h,
    count(DISTINCT user_id) AS users, count(DISTINCT (user_id, point_date)) AS user_days
FROM (SELECT *, date_trunc('month', point_date)::DATE AS month_start FROM daily_totals)
GROUP BY CUBE (user_id, label, month_start)
HAVING count(*) > 0
