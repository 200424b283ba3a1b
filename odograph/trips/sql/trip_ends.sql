-- needs: labelled_points
SELECT label_id, label,
    first({latitude: latitude, longitude: longitude} ORDER BY recorded_at, trajectory_id, latitude, longitude)
        AS origin,
    last({latitude: latitude, longitude: longitude} ORDER BY recorded_at, trajectory_id, latitude, longitude)
        AS destination
FROM labelled_points
GROUP BY ALL
