-- needs: track_fixes
WITH entries AS (
    SELECT * FROM track_fixes
    QUALIFY (cell_y, cell_x) IS DISTINCT FROM lag((cell_y, cell_x))
        OVER (PARTITION BY user_id, trajectory_id ORDER BY fix_no)
)
SELECT cell_y, cell_x, next_y, next_x, list_sort(list(seconds))[(count(*) + 1) // 2] AS travel_s
FROM (
    SELECT cell_y, cell_x, lead(cell_y) OVER track AS next_y, lead(cell_x) OVER track AS next_x,
        date_diff('second', recorded_at, lead(recorded_at) OVER track) AS seconds
    FROM entries
    WINDOW track AS (PARTITION BY user_id, trajectory_id ORDER BY fix_no)
)
WHERE abs(cell_y - next_y) <= 1 AND abs(cell_x - next_x) <= 1
GROUP BY ALL
