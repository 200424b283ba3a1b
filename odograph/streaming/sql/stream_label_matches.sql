-- needs: valid_feed
SELECT label_id, l.user_id, label, count(*) AS points, min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM valid_feed p
JOIN trip_labels l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time
WHERE label <> '' AND abs(date_diff('second', p.received_at, l.received_at)) <= 1209600
GROUP BY ALL
