-- needs: archive_paths
SELECT file_path,
    CASE WHEN track_user <> '' THEN 'track' WHEN diary_user <> '' THEN 'labels' ELSE 'other' END AS file_kind,
    track_user || diary_user AS user_id, trajectory_id
FROM archive_paths
