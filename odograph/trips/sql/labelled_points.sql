-- needs: clean_points, clean_labels
SELECT p.*, label_id, start_time, end_time, label
FROM clean_points p
JOIN clean_labels l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time
