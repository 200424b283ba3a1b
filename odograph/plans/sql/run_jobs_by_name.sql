-- needs: archive_labels, archive_matches, archive_segments
WITH sizes AS (
    SELECT count(*) AS segments, count(DISTINCT label_id) AS trips, count(DISTINCT (user_id, label)) AS user_modes,
        count(DISTINCT (user_id, label, point_date)) AS days
    FROM archive_segments
)
SELECT * FROM (VALUES
    ('daily_statistics', 'dataset', true, (SELECT count(*) FROM archive_matches)),
    ('daily_statistics', 'partial', true, (SELECT segments FROM sizes)),
    ('daily_statistics', 'daily_values', true, (SELECT days FROM sizes)),
    ('daily_statistics', 'daily_statistics', true, (SELECT user_modes FROM sizes)),
    ('transportation_statistics', 'dataset', true, (SELECT count(*) FROM archive_matches)),
    ('transportation_statistics', 'partial_distances', true, (SELECT segments FROM sizes)),
    ('transportation_statistics', 'trip_distances', true, (SELECT trips FROM sizes)),
    ('transportation_statistics', 'transportation_statistics', true, (SELECT user_modes FROM sizes)),
    ('transportation_modes', 'dataset', true, (SELECT count(*) FROM archive_labels)),
    ('transportation_modes', 'transportation_modes', false, (SELECT count(DISTINCT label) FROM archive_labels))
) AS folders (job_name, folder, has_header, row_count)
