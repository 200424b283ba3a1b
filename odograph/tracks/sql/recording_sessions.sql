-- needs: session_fixes
SELECT user_id, session_no, min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) AS fixes,
    sum(if(opens, 0, 12742 * asin(least(list_distance(v, previous_v) / 2, 1)))) AS path_km
FROM session_fixes
GROUP BY ALL
