-- needs: track_fixes
WITH entries AS (
    SELECT *, cell_y || ':' || cell_x AS cell FROM track_fixes
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY user_id, trajectory_id ORDER BY fix_no)
), passed AS (
    SELECT user_id, trajectory_id, string_agg(cell, '>') OVER four AS route
    FROM entries
    WINDOW four AS (PARTITION BY user_id, trajectory_id ORDER BY fix_no ROWS 3 PRECEDING)
    QUALIFY count(*) OVER four = 4
)
SELECT route, count(*) AS passages, count(DISTINCT (user_id, trajectory_id)) AS trajectories,
    count(DISTINCT user_id) AS users
FROM passed
GROUP BY ALL
HAVING users >= 2
