SELECT issue_number, asked_repo, 'comment' AS entry_type,
    list_position(recent_comment_ids, comment_id)::BIGINT AS entry_no,
    c.created_at, c.author, NULL::VARCHAR AS event_type, c.body AS text
FROM item_detail_lookup
JOIN comments_silver c ON parent_type = item_type AND parent_id = item_id
WHERE list_contains(recent_comment_ids, comment_id)
UNION ALL
SELECT issue_number, asked_repo, 'event', event_no, t.created_at, NULL, event_type, detail
FROM item_detail_lookup
JOIN item_timelines t USING (item_type, item_id)
