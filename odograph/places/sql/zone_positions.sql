-- needs: clean_points
WITH edges AS (
    SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || [ring[1]]) AS b
    FROM zones
    WHERE len(ring) >= 3
        AND len(ring) = len([c FOR c IN ring IF c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180])
)
SELECT zone_id, latitude, longitude
FROM (SELECT DISTINCT latitude, longitude FROM clean_points)
JOIN edges ON least(a.latitude, b.latitude) <= latitude AND latitude < greatest(a.latitude, b.latitude)
GROUP BY ALL
HAVING count(*) FILTER (
    a.longitude + (latitude - a.latitude) * (b.longitude - a.longitude) / (b.latitude - a.latitude) > longitude
) % 2 = 1
