-- needs: track_fixes
SELECT user_id, trajectory_id, len(content) AS points, count(*) OVER (PARTITION BY content) AS group_size,
    first_value(user_id) OVER members AS kept_user_id, first_value(trajectory_id) OVER members AS kept_trajectory_id
FROM (
    SELECT user_id, trajectory_id, list((recorded_at, latitude, longitude) ORDER BY fix_no) AS content
    FROM track_fixes
    GROUP BY ALL
)
WINDOW members AS (PARTITION BY content ORDER BY user_id, trajectory_id)
QUALIFY group_size > 1
