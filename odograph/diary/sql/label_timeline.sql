-- needs: forward_labels
WITH stretches AS (
    SELECT user_id, since, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS until
    FROM (SELECT DISTINCT user_id, unnest([start_time, end_time]) AS since FROM forward_labels)
), won AS (
    SELECT s.*, label_id, label
    FROM stretches s
    JOIN forward_labels l ON s.user_id = l.user_id AND start_time <= since AND since < end_time
    QUALIFY row_number() OVER (PARTITION BY s.user_id, since ORDER BY start_time DESC, label_id DESC) = 1
), flagged AS (
    SELECT *, since > lag(until) OVER (PARTITION BY label_id ORDER BY since) AS resumes FROM won
)
SELECT user_id, min(since) AS piece_start, max(until) AS piece_end, label_id, label
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY label_id ORDER BY since) AS piece_no FROM flagged)
GROUP BY user_id, label_id, label, piece_no
