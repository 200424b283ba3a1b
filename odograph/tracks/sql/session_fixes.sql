-- needs: user_fixes
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY recorded_at, latitude, longitude) AS session_no
FROM (
    SELECT *, lag(v, 1, v) OVER line AS previous_v,
        coalesce(recorded_at > lag(recorded_at) OVER line + INTERVAL 1200 SECOND, true) AS opens
    FROM user_fixes
    WINDOW line AS (PARTITION BY user_id ORDER BY recorded_at, latitude, longitude)
)
