-- needs: archive_matches
SELECT user_id, label, label_id, point_date, 6371 * acos(cosine) AS km, hours
FROM (
    SELECT *, date_diff('second', recorded_at, lead(recorded_at) OVER trip) / 3600 AS hours,
        latitude <> lead(latitude) OVER trip OR longitude <> lead(longitude) OVER trip AS moves,
        sin(radians(latitude)) * sin(radians(lead(latitude) OVER trip))
            + cos(radians(latitude)) * cos(radians(lead(latitude) OVER trip))
            * cos(radians(longitude) - radians(lead(longitude) OVER trip)) AS cosine
    FROM archive_matches
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude)
)
WHERE moves AND cosine BETWEEN -1 AND 1
