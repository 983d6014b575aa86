SELECT item_type, item_id, repo, number, title, body, state, author, created_at, closed_at, merged_at,
    lead_time, labels, assignees, status, customer_name, issue_type,
    coalesce(len(c.ids), 0) AS n_comments,
    coalesce(c.ids[:5], []) AS recent_comment_ids,
    (SELECT count(*) FROM timeline_silver t WHERE t.parent_type = item_type AND t.parent_id = item_id) AS n_events
FROM all_items
LEFT JOIN (
    SELECT issue_id, status, customer_name, issue_type
    FROM project_items_silver
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY updated_at DESC, project_item_id DESC) = 1
) p ON p.issue_id = CASE item_type WHEN 'ISSUE' THEN item_id END
LEFT JOIN (
    SELECT parent_type, parent_id, list(comment_id ORDER BY created_at DESC, comment_id DESC) AS ids
    FROM comments_silver
    GROUP BY ALL
) c ON c.parent_type = item_type AND c.parent_id = item_id
