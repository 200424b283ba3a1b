SELECT file_path, file_text,
    regexp_extract(file_path, '(?:^|[/\\])([0-9]+)[/\\]Trajectory[/\\][0-9]+\.plt$', 1) AS track_user,
    regexp_extract(file_path, '[/\\]Trajectory[/\\]([0-9]+)\.plt$', 1) AS trajectory_id,
    regexp_extract(file_path, '(?:^|[/\\])([0-9]+)[/\\]labels\.txt$', 1) AS diary_user
FROM archive_files
