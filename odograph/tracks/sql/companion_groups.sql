-- needs: clean_points, travel_companions
WITH RECURSIVE links AS (
    SELECT unnest([user_a, user_b]) AS here, unnest([user_b, user_a]) AS there
    FROM travel_companions
    WHERE shared_minutes >= 10
), reached AS (
    SELECT user_id, user_id AS member FROM clean_points
    UNION
    SELECT user_id, there FROM reached JOIN links ON here = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE here = user_id) AS companions
FROM reached
GROUP BY user_id
