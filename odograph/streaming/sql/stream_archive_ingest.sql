-- needs: archive_points, archive_labels
SELECT user_id, count(recorded_at) AS points, count(DISTINCT trajectory_id) AS trajectories, count(label) AS labels,
    min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM (SELECT * FROM archive_points UNION ALL BY NAME SELECT * FROM archive_labels)
GROUP BY ALL
