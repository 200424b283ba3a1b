-- needs: numbered_segments
SELECT user_id, label, label_id, latitude, longitude, point_date, recorded_at,
    next_latitude, next_longitude, next_recorded_at, dist_part_km, time_part_h
FROM numbered_segments
