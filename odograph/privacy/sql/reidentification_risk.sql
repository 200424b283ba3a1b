-- needs: session_ends
WITH places AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS places
    FROM (SELECT DISTINCT user_id, cell FROM session_ends WHERE is_end)
), clues AS (
    SELECT a.user_id, a.places, a.cell <> b.cell OR a.places = 1 AS is_clue,
        count(*) OVER (PARTITION BY a.cell, b.cell) AS crowd
    FROM places a
    JOIN places b ON a.user_id = b.user_id AND a.cell <= b.cell
)
SELECT user_id, places, count(*) AS clues, count(*) FILTER (crowd = 1) AS unique_clues, min(crowd) AS smallest_crowd,
    avg(1 / crowd) AS mean_risk
FROM clues
WHERE is_clue
GROUP BY ALL
