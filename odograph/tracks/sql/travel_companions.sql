-- needs: user_fixes
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT date_trunc('minute', a.recorded_at)) AS shared_minutes,
    count(DISTINCT a.point_date) AS shared_days, min(a.recorded_at) AS first_at, max(a.recorded_at) AS last_at
FROM user_fixes a
JOIN (SELECT *, unnest(generate_series(-30, 30)) AS shift FROM user_fixes) b
    ON a.recorded_at = b.recorded_at + to_seconds(shift)
WHERE a.user_id < b.user_id AND 12742 * asin(least(list_distance(a.v, b.v) / 2, 1)) <= 0.05
GROUP BY ALL
