-- needs: valid_feed
WITH lags AS (
    SELECT user_id, date_diff('second', recorded_at, max(recorded_at) OVER earlier) AS lag_s
    FROM valid_feed
    WINDOW earlier AS (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
)
SELECT allowance_s, (SELECT count(*) FROM lags WHERE lag_s > allowance_s) AS late_points,
    (SELECT count(DISTINCT user_id) FROM lags WHERE lag_s > allowance_s) AS late_users,
    (SELECT avg(coalesce(lag_s > allowance_s, false)::INT) FROM lags) AS late_share
FROM (VALUES (60), (600), (3600), (86400), (604800)) AS allowances (allowance_s)
