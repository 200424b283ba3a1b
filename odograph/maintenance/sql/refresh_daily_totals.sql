-- needs: daily_totals, versioned_segments
SELECT *
FROM daily_totals
LEFT JOIN (
    SELECT user_id, label, point_date, sum(km) AS previous_distance_km
    FROM versioned_segments
    WHERE version = 'prompt'
    GROUP BY ALL
) USING (user_id, label, point_date)
