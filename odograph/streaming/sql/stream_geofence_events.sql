-- needs: prompt_feed, zone_positions
WITH steps AS (
    SELECT user_id, recorded_at, coalesce(zone_ids, []) AS inside,
        coalesce(lag(zone_ids) OVER (PARTITION BY user_id ORDER BY recorded_at), []) AS was_inside
    FROM (SELECT DISTINCT ON (user_id, recorded_at) * FROM prompt_feed ORDER BY latitude, longitude)
    LEFT JOIN (SELECT latitude, longitude, list(zone_id) AS zone_ids FROM zone_positions GROUP BY ALL)
        USING (latitude, longitude)
)
SELECT user_id, zone_id, recorded_at AS event_at, if(list_contains(inside, zone_id), 'enter', 'exit') AS event_kind
FROM (SELECT *, unnest(inside || was_inside) AS zone_id FROM steps)
WHERE list_contains(inside, zone_id) <> list_contains(was_inside, zone_id)
