-- needs: track_lines, diary_lines
SELECT file_path, line_no,
    CASE WHEN field_count < 7 THEN 'field_count'
        WHEN recorded_at IS NULL THEN 'bad_time'
        WHEN (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_position'
    END AS reason,
    line_text
FROM track_lines
WHERE reason IS NOT NULL AND line_no > 6 AND trim(line_text, ' ') <> ''
UNION ALL
SELECT file_path, line_no,
    CASE WHEN field_count <> 3 THEN 'field_count'
        WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_time'
        WHEN label = '' THEN 'no_mode'
    END AS reason,
    line_text
FROM diary_lines
WHERE reason IS NOT NULL
