-- needs: track_fixes
SELECT DISTINCT * EXCLUDE (trajectory_id, fix_no) FROM track_fixes
