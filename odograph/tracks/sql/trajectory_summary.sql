-- needs: track_fixes
SELECT user_id, trajectory_id, count(*) AS fixes, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude,
    sum(12742 * asin(least(list_distance(v, previous_v) / 2, 1))) AS path_km, max(gap_s) AS longest_gap_s
FROM (
    SELECT *, lag(v, 1, v) OVER track AS previous_v,
        date_diff('second', lag(recorded_at) OVER track, recorded_at) AS gap_s
    FROM track_fixes
    WINDOW track AS (PARTITION BY user_id, trajectory_id ORDER BY fix_no)
)
GROUP BY ALL
