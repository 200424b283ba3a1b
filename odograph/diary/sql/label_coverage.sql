-- needs: clean_points, clean_labels, labelled_points
SELECT user_id, count(depth) AS points, count(*) FILTER (depth = 0) AS unlabelled_points,
    count(*) FILTER (depth > 1) AS multi_labelled_points, count(is_empty) AS labels,
    count(*) FILTER (is_empty) AS empty_labels, avg((depth > 0)::INT) AS labelled_share
FROM (
    SELECT user_id, (
        SELECT count(*) FROM clean_labels l WHERE l.user_id = p.user_id AND recorded_at BETWEEN start_time AND end_time
    ) AS depth
    FROM clean_points p
    UNION ALL BY NAME
    SELECT user_id, label_id NOT IN (SELECT label_id FROM labelled_points) AS is_empty FROM clean_labels
)
GROUP BY ALL
