-- needs: clean_points
SELECT zoom, least(floor(2 ^ zoom * (longitude + 180) / 360), 2 ^ zoom - 1)::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS points, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([4, 8, 12, 16]) AS zoom FROM clean_points WHERE latitude BETWEEN -85 AND 85)
GROUP BY ALL
