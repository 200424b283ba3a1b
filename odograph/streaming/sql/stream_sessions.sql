-- needs: prompt_feed
SELECT user_id, min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) AS points
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 1200 SECOND) OVER (PARTITION BY user_id ORDER BY recorded_at)
        AS session_no
    FROM (
        SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY user_id ORDER BY recorded_at) AS pause
        FROM prompt_feed
    )
)
GROUP BY user_id, session_no
