-- needs: clean_points
WITH steps AS (
    SELECT *, lead(recorded_at) OVER track AS until,
        lead(latitude) OVER track - latitude AS north, lead(longitude) OVER track - longitude AS east
    FROM (SELECT DISTINCT ON (user_id, trajectory_id, recorded_at) * FROM clean_points ORDER BY latitude, longitude)
    WINDOW track AS (PARTITION BY user_id, trajectory_id ORDER BY recorded_at)
), ticks AS (
    SELECT *, unnest(range(date_trunc('minute', recorded_at) + INTERVAL 1 MINUTE, until, INTERVAL 1 MINUTE)) AS tick
    FROM steps
    WHERE until <= recorded_at + INTERVAL 300 SECOND
)
SELECT user_id, trajectory_id, recorded_at AS minute_at, latitude, longitude, false AS interpolated
FROM steps
WHERE second(recorded_at) = 0
UNION ALL
SELECT user_id, trajectory_id, tick, latitude + north * part, longitude + east * part, true
FROM (SELECT *, epoch(tick - recorded_at) / epoch(until - recorded_at) AS part FROM ticks)
