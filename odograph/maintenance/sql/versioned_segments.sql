-- needs: valid_feed, merge_label_edits
-- The segments of the promptly received rows alone, and those of the edited diary.
WITH matches AS (
    SELECT 'prompt' AS version, p.*, label_id, label
    FROM valid_feed p
    JOIN trip_labels l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time AND label <> ''
    WHERE p.received_at <= recorded_at + INTERVAL 24 HOUR AND l.received_at <= end_time + INTERVAL 24 HOUR
    UNION ALL
    SELECT 'edited', p.*, label_id, label
    FROM valid_feed p
    JOIN merge_label_edits l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time AND label <> ''
)
SELECT version, user_id, label, label_id, point_date, 6371 * acos(cosine) AS km, hours
FROM (
    SELECT *, date_diff('second', recorded_at, lead(recorded_at) OVER trip) / 3600 AS hours,
        latitude <> lead(latitude) OVER trip OR longitude <> lead(longitude) OVER trip AS moves,
        sin(radians(latitude)) * sin(radians(lead(latitude) OVER trip))
            + cos(radians(latitude)) * cos(radians(lead(latitude) OVER trip))
            * cos(radians(longitude) - radians(lead(longitude) OVER trip)) AS cosine
    FROM matches
    WINDOW trip AS (PARTITION BY version, label_id ORDER BY recorded_at, trajectory_id, latitude, longitude)
)
WHERE moves AND cosine BETWEEN -1 AND 1
