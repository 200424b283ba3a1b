-- needs: numbered_segments
SELECT label_id, segment_no, user_id, label, recorded_at, next_recorded_at,
    dist_part_km / nullif(time_part_h, 0) AS speed_kmh
FROM numbered_segments
