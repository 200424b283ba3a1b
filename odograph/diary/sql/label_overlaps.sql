-- needs: forward_labels
SELECT a.label_id AS label_id_a, b.label_id AS label_id_b, a.user_id,
    date_diff('second', greatest(a.start_time, b.start_time), least(a.end_time, b.end_time)) AS overlap_s,
    a.label = b.label AS same_mode, a.start_time = b.start_time AND a.end_time = b.end_time AS same_interval
FROM forward_labels a
JOIN forward_labels b ON a.user_id = b.user_id AND a.label_id < b.label_id
WHERE overlap_s >= 0
