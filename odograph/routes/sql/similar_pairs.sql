-- needs: footprint_cells
SELECT a.label_id, b.label_id AS other_label_id, count(*) AS shared_cells,
    count(*) / (a.cells + b.cells - count(*)) AS jaccard
FROM footprint_cells a
JOIN footprint_cells b ON a.y = b.y AND a.x = b.x AND a.user_id <> b.user_id
GROUP BY a.label_id, b.label_id, a.cells, b.cells
HAVING jaccard >= 0.5
