-- needs: clean_points, forward_labels, labelled_points
SELECT p.*, label_id, label,
    greatest(date_diff('second', recorded_at, start_time), date_diff('second', end_time, recorded_at)) AS gap_s
FROM (SELECT user_id, recorded_at FROM clean_points EXCEPT SELECT user_id, recorded_at FROM labelled_points) p
LEFT JOIN forward_labels l
    ON l.user_id = p.user_id AND recorded_at BETWEEN start_time - INTERVAL 300 SECOND AND end_time + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY p.user_id, recorded_at ORDER BY gap_s, label_id) = 1
