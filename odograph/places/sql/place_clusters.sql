-- needs: trip_ends, unit_vectors
WITH RECURSIVE spots AS (
    SELECT * FROM (SELECT label_id, destination.* FROM trip_ends) JOIN unit_vectors USING (latitude, longitude)
), neighbours AS (
    SELECT a.label_id AS here, b.label_id AS there
    FROM spots a
    JOIN spots b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 12742 * asin(least(list_distance(a.v, b.v) / 2, 1)) <= 0.1
), from_cores AS (
    SELECT * FROM neighbours QUALIFY count(*) OVER (PARTITION BY here) >= 4
), reached AS (
    SELECT here AS core_id, here AS label_id FROM from_cores
    UNION
    SELECT core_id, there FROM reached JOIN from_cores ON here = label_id
)
SELECT label_id, latitude, longitude,
    CASE bool_or(core_id = label_id) WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS point_role,
    min(core_id) AS place_id
FROM spots
LEFT JOIN reached USING (label_id)
GROUP BY label_id, latitude, longitude
