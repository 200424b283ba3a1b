-- needs: trip_totals
SELECT t.label, row_number() OVER ranking::INT AS rank_no, label_id, t.user_id, start_time,
    total_distance_km, total_duration_h
FROM trip_totals t
JOIN trip_labels USING (label_id)
WINDOW ranking AS (PARTITION BY t.label ORDER BY round(total_distance_km * 1000) DESC, label_id)
QUALIFY rank_no <= 10
