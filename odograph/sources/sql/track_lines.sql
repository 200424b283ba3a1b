-- needs: archive_lines
-- Quoted fields are not handled here.
SELECT file_path, line_no, line_text, track_user AS user_id, trajectory_id, len(f) AS field_count,
    try_cast(f[1] AS DOUBLE) AS latitude,
    try_cast(f[2] AS DOUBLE) AS longitude,
    CASE WHEN regexp_full_match(f[6] || ' ' || f[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') END AS recorded_at
FROM (SELECT *, string_split(line_text, ',') AS f FROM archive_lines WHERE track_user <> '')
