-- needs: user_fixes
WITH centred AS (
    SELECT *, radians(avg(latitude) OVER person) AS north, radians(avg(longitude) OVER person) AS east,
        count(*) OVER (PARTITION BY user_id, cell_y, cell_x) / count(*) OVER person AS share
    FROM user_fixes
    WINDOW person AS (PARTITION BY user_id)
), measured AS (
    SELECT *, 12742 * asin(list_distance(v, [cos(north) * cos(east), cos(north) * sin(east), sin(north)]) / 2) AS km
    FROM centred
)
SELECT user_id, count(*) AS fixes, count(DISTINCT point_date) AS active_days, count(DISTINCT (cell_y, cell_x)) AS cells,
    if(count(DISTINCT (latitude, longitude)) = 1, 0, sqrt(avg(km * km))) AS gyration_km,
    avg(-log2(share)) AS entropy_bits
FROM measured
GROUP BY ALL
