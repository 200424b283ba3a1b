-- needs: archive_points, archive_labels
SELECT p.*, label_id, label
FROM archive_points p
JOIN archive_labels l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time
