-- needs: clean_points
WITH received AS (
    SELECT user_id, count(*) AS total_rows, count(*) FILTER (user_id = '') AS no_user,
        count(*) FILTER (user_id <> '' AND recorded_at IS NULL) AS no_time
    FROM gps_points
    GROUP BY ALL
), times AS (
    SELECT user_id, recorded_at, count(*) AS n, count(DISTINCT (latitude, longitude)) AS positions
    FROM clean_points
    GROUP BY ALL
)
SELECT user_id, total_rows, no_user, no_time,
    (total_rows - no_user - no_time - coalesce(sum(n), 0))::BIGINT AS bad_position,
    coalesce(sum(n), 0)::BIGINT AS valid_rows, coalesce(sum(n - positions), 0)::BIGINT AS repeated_rows,
    count(*) FILTER (positions > 1) AS conflicting_times
FROM received
LEFT JOIN times USING (user_id)
GROUP BY user_id, total_rows, no_user, no_time
