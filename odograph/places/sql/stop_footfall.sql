-- needs: user_fixes, unit_vectors
WITH near AS (
    SELECT stop_id, {user_id: user_id, instant: recorded_at} AS fix, {user_id: user_id, day: point_date} AS user_day,
        user_id
    FROM (transit_stops JOIN unit_vectors USING (latitude, longitude)) s
    JOIN user_fixes f ON f.latitude BETWEEN s.latitude - 0.001 AND s.latitude + 0.001
    WHERE 12742 * asin(least(list_distance(s.v, f.v) / 2, 1)) <= 0.1
)
SELECT stop_id, stop_kind, count(DISTINCT fix) AS fixes, count(DISTINCT user_day) AS user_days,
    count(DISTINCT user_id) AS users
FROM transit_stops
LEFT JOIN near USING (stop_id)
GROUP BY ALL
