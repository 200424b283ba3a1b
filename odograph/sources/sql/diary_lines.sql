-- needs: archive_lines
-- Quoted fields are not handled here.
SELECT file_path, line_no, line_text, diary_user AS user_id, len(f) AS field_count, f[3] AS label,
    CASE WHEN regexp_full_match(f[1], '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(f[1], '%Y/%m/%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_full_match(f[2], '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(f[2], '%Y/%m/%d %H:%M:%S') END AS end_time
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM archive_lines WHERE diary_user <> '')
WHERE trim(line_text, ' ') <> ''
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)
