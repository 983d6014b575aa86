SELECT *
FROM (
    SELECT 'comments' AS child_table, comment_id::VARCHAR AS child_id, parent_type, parent_id FROM comments_silver
    UNION ALL SELECT 'timeline', event_uid, parent_type, parent_id FROM timeline_silver
    UNION ALL SELECT 'project_items', project_item_id::VARCHAR, 'ISSUE', issue_id FROM project_items_silver
)
WHERE parent_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM all_items WHERE item_type = parent_type AND item_id = parent_id)
