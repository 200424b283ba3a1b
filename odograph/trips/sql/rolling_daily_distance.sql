-- needs: daily_totals
WITH travelled AS (
    SELECT user_id, point_date AS calendar_date, sum(daily_distance_km) AS km FROM daily_totals GROUP BY ALL
), calendar AS (
    SELECT user_id, unnest(generate_series(min(point_date), max(point_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM daily_totals
    GROUP BY user_id
)
SELECT user_id, calendar_date, coalesce(km, 0) AS distance_km,
    coalesce(sum(km) OVER (series ROWS 6 PRECEDING), 0) AS week_km,
    calendar_date - coalesce(max(calendar_date) FILTER (km IS NULL) OVER series, min(calendar_date) OVER series - 1)
        AS streak_days
FROM calendar
LEFT JOIN travelled USING (user_id, calendar_date)
WINDOW series AS (PARTITION BY user_id ORDER BY calendar_date)
