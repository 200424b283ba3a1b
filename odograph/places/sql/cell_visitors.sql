-- needs: clean_points
SELECT floor(128 * latitude)::INT AS cell_y, floor(128 * longitude)::INT AS cell_x, period,
    count(*) AS points, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([strftime(recorded_at, '%Y'), 'all']) AS period FROM clean_points)
GROUP BY ALL
