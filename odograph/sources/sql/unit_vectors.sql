-- The great-circle distance of two positions is 12742 * asin(list_distance(v1, v2) / 2) km.
SELECT latitude, longitude,
    [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS v
FROM (SELECT latitude, longitude FROM gps_points UNION SELECT latitude, longitude FROM transit_stops)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
