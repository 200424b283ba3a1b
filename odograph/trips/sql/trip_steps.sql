-- needs: labelled_points, unit_vectors
SELECT user_id, label, label_id, recorded_at, latitude, longitude, next_recorded_at, next_latitude, next_longitude,
    CASE WHEN next_recorded_at IS NULL THEN 'last'
        WHEN latitude = next_latitude AND longitude = next_longitude THEN 'standing'
        WHEN cosine BETWEEN -1 AND 1 THEN 'moving'
        ELSE 'undefined'
    END AS step_kind,
    CASE WHEN step_kind = 'moving' THEN 6371 * acos(cosine) END AS dist_part_km,
    CASE WHEN step_kind <> 'last' THEN 12742 * asin(least(list_distance(v, next_v) / 2, 1)) END AS true_km,
    date_diff('second', recorded_at, next_recorded_at) / 3600 AS time_part_h
FROM (
    SELECT *, lead(latitude) OVER trip AS next_latitude, lead(longitude) OVER trip AS next_longitude,
        lead(recorded_at) OVER trip AS next_recorded_at, lead(v) OVER trip AS next_v,
        sin(radians(latitude)) * sin(radians(next_latitude)) + cos(radians(latitude)) * cos(radians(next_latitude))
            * cos(radians(longitude) - radians(next_longitude)) AS cosine
    FROM labelled_points
    JOIN unit_vectors USING (latitude, longitude)
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude)
)
WHERE NOT (step_kind = 'standing' AND time_part_h = 0)
