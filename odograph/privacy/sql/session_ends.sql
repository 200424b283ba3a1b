-- needs: session_fixes
SELECT *, (floor(128 * latitude), floor(128 * longitude)) AS cell,
    opens OR lead(opens, 1, true) OVER (PARTITION BY user_id ORDER BY recorded_at, latitude, longitude) AS is_end
FROM session_fixes
