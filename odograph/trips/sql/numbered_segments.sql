-- needs: labelled_points
SELECT *, 6371 * acos(cosine) AS dist_part_km, date_diff('second', recorded_at, next_recorded_at) / 3600 AS time_part_h,
    row_number() OVER (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude) AS segment_no
FROM (
    SELECT *, lead(latitude) OVER trip AS next_latitude, lead(longitude) OVER trip AS next_longitude,
        lead(recorded_at) OVER trip AS next_recorded_at,
        sin(radians(latitude)) * sin(radians(next_latitude)) + cos(radians(latitude)) * cos(radians(next_latitude))
            * cos(radians(longitude) - radians(next_longitude)) AS cosine
    FROM labelled_points
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude)
)
WHERE (latitude <> next_latitude OR longitude <> next_longitude) AND cosine BETWEEN -1 AND 1
