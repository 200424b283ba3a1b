-- needs: archive_points
SELECT * EXCLUDE (file_path) FROM archive_points
