-- needs: forward_labels, trip_totals
SELECT user_id, journey_no, min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS legs,
    list(label ORDER BY start_time, end_time, label_id) AS modes, coalesce(sum(total_distance_km), 0) AS distance_km
FROM (
    SELECT *, 1 + count(*) FILTER (start_time > reached + INTERVAL 20 MINUTE)
        OVER (PARTITION BY user_id ORDER BY start_time, end_time, label_id) AS journey_no
    FROM (
        SELECT *, max(end_time) OVER (
            PARTITION BY user_id ORDER BY start_time, end_time, label_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
        FROM forward_labels
        LEFT JOIN trip_totals USING (label_id, user_id, label)
    )
)
GROUP BY user_id, journey_no
