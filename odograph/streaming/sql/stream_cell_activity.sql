-- needs: prompt_feed
SELECT time_bucket(INTERVAL 15 MINUTE, recorded_at) - to_minutes(back) AS window_start,
    floor(128 * latitude)::INT AS cell_y, floor(128 * longitude)::INT AS cell_x,
    count(*) AS fixes, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT user_id, recorded_at, latitude, longitude, unnest([0, 15, 30, 45]) AS back FROM prompt_feed)
GROUP BY ALL
