-- needs: diary_lines
SELECT file_path, user_id, row_number() OVER (ORDER BY file_path, line_no) AS label_id, start_time, end_time, label
FROM diary_lines
WHERE field_count = 3 AND start_time IS NOT NULL AND end_time IS NOT NULL AND label <> ''
