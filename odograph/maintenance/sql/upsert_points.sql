-- needs: valid_feed
SELECT user_id, recorded_at, trajectory_id, latitude, longitude, received_at,
    min(received_at) OVER versions AS first_received_at
FROM valid_feed
WINDOW versions AS (PARTITION BY user_id, recorded_at)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, trajectory_id, latitude, longitude) = 1
