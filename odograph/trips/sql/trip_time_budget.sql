-- needs: labelled_points, trip_segments
WITH steps AS (
    SELECT *, date_diff('second', recorded_at, lead(recorded_at) OVER trip) AS seconds,
        latitude = lead(latitude) OVER trip AND longitude = lead(longitude) OVER trip AS stands
    FROM labelled_points
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude)
), recorded AS (
    SELECT label_id, user_id, label, date_diff('second', start_time, end_time) AS labelled_s,
        date_diff('second', min(recorded_at), max(recorded_at)) AS recorded_s,
        coalesce(sum(seconds) FILTER (stands), 0)::BIGINT AS standing_s
    FROM steps
    GROUP BY ALL
), moved AS (
    SELECT label_id, sum(date_diff('second', recorded_at, next_recorded_at))::BIGINT AS seconds
    FROM trip_segments
    GROUP BY ALL
)
SELECT label_id, user_id, label, labelled_s, coalesce(seconds, 0) AS moving_s, standing_s,
    recorded_s - moving_s - standing_s AS undefined_s, labelled_s - recorded_s AS unrecorded_s
FROM recorded
LEFT JOIN moved USING (label_id)
