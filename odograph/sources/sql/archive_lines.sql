-- needs: archive_paths
SELECT * EXCLUDE (file_text, lines), unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM archive_paths)
