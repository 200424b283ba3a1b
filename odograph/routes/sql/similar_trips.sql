-- needs: similar_pairs
SELECT label_id, row_number() OVER (PARTITION BY label_id ORDER BY jaccard DESC, other_label_id)::INT AS rank_no,
    other_label_id, shared_cells, jaccard
FROM similar_pairs
QUALIFY rank_no <= 3
