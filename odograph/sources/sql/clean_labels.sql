SELECT label_id, user_id, start_time, end_time, label
FROM trip_labels
WHERE user_id <> '' AND start_time IS NOT NULL AND end_time IS NOT NULL AND label <> ''
