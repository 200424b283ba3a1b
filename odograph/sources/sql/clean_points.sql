-- needs: valid_feed
SELECT user_id, trajectory_id, point_date, recorded_at, latitude, longitude FROM valid_feed
