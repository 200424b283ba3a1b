-- needs: track_fixes, zone_positions
SELECT zone_id, user_id, trajectory_id,
    row_number() OVER (PARTITION BY zone_id, user_id, trajectory_id ORDER BY fixes_outside) AS visit_no,
    min(recorded_at) AS entered_at, max(recorded_at) AS left_at, count(*) AS fixes
FROM (
    SELECT *, fix_no - row_number() OVER (PARTITION BY zone_id, user_id, trajectory_id ORDER BY fix_no) AS fixes_outside
    FROM track_fixes
    JOIN zone_positions USING (latitude, longitude)
)
GROUP BY zone_id, user_id, trajectory_id, fixes_outside
