-- needs: valid_feed
SELECT * FROM valid_feed WHERE received_at <= recorded_at + INTERVAL 24 HOUR
