-- needs: track_lines
SELECT file_path, user_id, trajectory_id, recorded_at::DATE AS point_date, recorded_at, latitude, longitude
FROM track_lines
WHERE recorded_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
