-- needs: session_ends
WITH judged AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cell) < 3 OR EXISTS (
        FROM session_ends spot
        WHERE spot.is_end AND spot.user_id = f.user_id AND 12742 * asin(least(list_distance(spot.v, f.v) / 2, 1)) <= 0.2
    ) AS is_withheld
    FROM session_ends f
), runs AS (
    SELECT *, count(*) FILTER (is_withheld OR opens)
        OVER (PARTITION BY user_id ORDER BY recorded_at, latitude, longitude) AS run_no
    FROM judged
)
SELECT user_id || ':' || run_no AS piece, row_number() OVER along AS fix_no,
    date_trunc('month', min(recorded_at) OVER along)::DATE AS month_start,
    hour(min(recorded_at) OVER along)::INT AS hour_of_day,
    date_diff('second', min(recorded_at) OVER along, recorded_at) AS elapsed_s, latitude, longitude
FROM runs
WHERE NOT is_withheld
WINDOW along AS (PARTITION BY user_id, run_no ORDER BY recorded_at, latitude, longitude)
QUALIFY count(*) OVER (PARTITION BY user_id, run_no) > 1
