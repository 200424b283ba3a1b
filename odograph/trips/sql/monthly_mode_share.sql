-- needs: daily_totals
WITH shares AS (
    SELECT date_trunc('month', point_date)::DATE AS month_start, label,
        sum(daily_distance_km) / nullif(sum(sum(daily_distance_km)) OVER whole, 0) AS distance_share,
        sum(daily_duration_h) / nullif(sum(sum(daily_duration_h)) OVER whole, 0) AS duration_share
    FROM daily_totals
    GROUP BY month_start, label
    WINDOW whole AS (PARTITION BY month_start)
)
SELECT *, (
    SELECT sum(p.distance_share * (p.label = s.label)::INT) FROM shares p
    WHERE p.month_start = s.month_start - INTERVAL 1 MONTH
) AS previous_distance_share
FROM shares s
