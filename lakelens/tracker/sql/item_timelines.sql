SELECT item_type, item_id,
    row_number() OVER (PARTITION BY item_type, item_id ORDER BY t.created_at, event_uid) AS event_no,
    repo, number, event_uid, event_type, detail, t.created_at
FROM timeline_silver t
JOIN all_items ON item_type = parent_type AND item_id = parent_id
