-- needs: labelled_points
SELECT *, count(*) OVER (PARTITION BY label_id) AS cells
FROM (SELECT DISTINCT label_id, user_id, floor(256 * latitude) AS y, floor(256 * longitude) AS x FROM labelled_points)
QUALIFY cells >= 10
