-- needs: forward_labels
SELECT user_id, label, min(start_time) AS start_time, max(end_time) AS end_time,
    count(*) AS entries, min(label_id) AS first_label_id
FROM (
    SELECT *, count(*) FILTER (start_time > reached + INTERVAL 1 SECOND)
        OVER (PARTITION BY user_id, label ORDER BY start_time, label_id) AS ride_no
    FROM (
        SELECT *, max(end_time) OVER (
            PARTITION BY user_id, label ORDER BY start_time, label_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
        FROM forward_labels
    )
)
GROUP BY user_id, label, ride_no
