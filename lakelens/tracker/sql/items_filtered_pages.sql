SELECT (row_number() OVER w - 1) // 200 + 1 AS page,
    ((row_number() OVER w - 1) % 200 + 1)::INTEGER AS row_in_page,
    project_item_id, customer_name, issue_type, status, created_at, assignees, title
FROM serving_items
WHERE created_at BETWEEN '2025-01-01' AND '2025-12-31'
    AND status IN ('신규', '진행중', '보류')
    AND issue_type IN ('개선', '장애', '버그')
    AND list_has_any(assignees, [printf('eng-%02d', n) FOR n IN range(1, 21)])
WINDOW w AS (ORDER BY created_at DESC, project_item_id)
