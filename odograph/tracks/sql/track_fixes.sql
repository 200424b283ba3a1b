-- needs: clean_points, unit_vectors
SELECT *, floor(128 * latitude)::INT AS cell_y, floor(128 * longitude)::INT AS cell_x,
    row_number() OVER (PARTITION BY user_id, trajectory_id ORDER BY recorded_at, latitude, longitude) AS fix_no
FROM (SELECT DISTINCT * FROM clean_points)
JOIN unit_vectors USING (latitude, longitude)
