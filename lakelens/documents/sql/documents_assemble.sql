SELECT concat_ws(':', doc_type, repo, id) AS doc_uid, doc_type, repo, updated_at,
    concat_ws(chr(10) || chr(10), '# ' || nullif(title, ''), nullif(body, '')) AS text
FROM (
    SELECT item_type AS doc_type, item_id AS id, repo, updated_at, title, body FROM all_items
    UNION ALL
    SELECT 'COMMENT', comment_id, repo, c.updated_at, NULL, c.body
    FROM comments_silver c JOIN all_items ON item_type = parent_type AND item_id = parent_id
    UNION ALL
    SELECT 'PROJECT_ITEM', project_item_id, repo, p.updated_at, title,
        concat_ws(' / ', customer_name, issue_type, status)
    FROM project_items_silver p JOIN current_issues USING (issue_id)
)
