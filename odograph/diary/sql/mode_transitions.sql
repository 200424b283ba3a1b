-- needs: forward_labels
SELECT from_label, to_label, count(*) AS transfers, count(DISTINCT user_id) AS users, avg(wait_s) AS avg_wait_s,
    count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS transfer_share
FROM (
    SELECT user_id, label AS from_label, lead(label) OVER diary AS to_label,
        date_diff('second', end_time, lead(start_time) OVER diary) AS wait_s
    FROM forward_labels
    WINDOW diary AS (PARTITION BY user_id ORDER BY start_time, end_time, label_id)
)
WHERE wait_s BETWEEN 0 AND 1200
GROUP BY from_label, to_label
