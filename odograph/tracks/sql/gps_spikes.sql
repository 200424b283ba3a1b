-- needs: track_fixes
SELECT user_id, trajectory_id, fix_no, recorded_at, latitude, longitude, km_in + km_out - km_direct AS detour_km
FROM (
    SELECT f.*, date_diff('second', p.recorded_at, f.recorded_at) AS s_in,
        date_diff('second', f.recorded_at, n.recorded_at) AS s_out,
        12742 * asin(least(list_distance(p.v, f.v) / 2, 1)) AS km_in,
        12742 * asin(least(list_distance(f.v, n.v) / 2, 1)) AS km_out,
        12742 * asin(least(list_distance(p.v, n.v) / 2, 1)) AS km_direct
    FROM track_fixes f
    JOIN track_fixes p ON p.user_id = f.user_id AND p.trajectory_id = f.trajectory_id AND p.fix_no = f.fix_no - 1
    JOIN track_fixes n ON n.user_id = f.user_id AND n.trajectory_id = f.trajectory_id AND n.fix_no = f.fix_no + 1
)
WHERE 3600 * km_in / greatest(s_in, 1) > 300 AND 3600 * km_out / greatest(s_out, 1) > 300
    AND 3600 * km_direct / greatest(s_in + s_out, 1) <= 300
