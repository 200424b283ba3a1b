-- needs: valid_feed
SELECT user_id, recorded_at, trajectory_id, latitude, longitude,
    max(received_at) OVER person AS last_received_at, count(*) OVER person AS points
FROM valid_feed
WINDOW person AS (PARTITION BY user_id)
QUALIFY row_number() OVER (person ORDER BY (recorded_at, received_at, trajectory_id, latitude, longitude) DESC) = 1
