-- needs: user_fixes
WITH instants AS (
    SELECT DISTINCT user_id, point_date + to_hours(unnest([3, 12, 27, 36])) AS instant FROM user_fixes
), cells AS (
    SELECT i.user_id, hour(instant) AS hour_of_day, cell_y, cell_x, count(*) AS n
    FROM instants i
    ASOF JOIN (SELECT DISTINCT ON (user_id, recorded_at) * FROM user_fixes ORDER BY latitude DESC, longitude DESC) f
        ON i.user_id = f.user_id AND instant >= recorded_at
    WHERE instant <= recorded_at + INTERVAL 12 HOUR AND (hour(instant) = 3 OR isodow(instant) <= 5)
    GROUP BY ALL
), homes AS (
    SELECT DISTINCT ON (user_id) * FROM cells WHERE hour_of_day = 3 ORDER BY n DESC, cell_y, cell_x
), workplaces AS (
    SELECT DISTINCT ON (user_id) *
    FROM cells ANTI JOIN homes USING (user_id, cell_y, cell_x)
    WHERE hour_of_day = 12
    ORDER BY n DESC, cell_y, cell_x
)
SELECT user_id, h.cell_y AS home_y, h.cell_x AS home_x, coalesce(h.n, 0) AS home_nights,
    w.cell_y AS work_y, w.cell_x AS work_x, coalesce(w.n, 0) AS work_days
FROM (SELECT DISTINCT user_id FROM user_fixes)
LEFT JOIN homes h USING (user_id)
LEFT JOIN workplaces w USING (user_id)
