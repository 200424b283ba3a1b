WITH deciding AS (
    SELECT * FROM label_edits
    WHERE edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT label_id, user_id, start_time, end_time, label, edit_id FROM deciding WHERE edit_kind = 'upsert'
UNION ALL
SELECT label_id, user_id, start_time, end_time, label, NULL FROM trip_labels ANTI JOIN deciding USING (label_id)
