SELECT *, recorded_at::DATE AS point_date
FROM gps_points
WHERE user_id <> '' AND recorded_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
