-- needs: path_keys, archive_points, archive_labels
SELECT file_path, file_kind, user_id, trajectory_id,
    count(start_time) AS valid_rows, min(start_time) AS first_at, max(end_time) AS last_at
FROM path_keys
LEFT JOIN (
    SELECT file_path, start_time, end_time FROM archive_labels
    UNION ALL
    SELECT file_path, recorded_at, recorded_at FROM archive_points
) USING (file_path)
GROUP BY ALL
