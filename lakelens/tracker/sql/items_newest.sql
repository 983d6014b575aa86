SELECT row_number() OVER (ORDER BY created_at DESC, project_item_id)::INTEGER AS rank,
    project_item_id, issue_number, left(title, 50) AS title, status, customer_name, assignee, created_at, closed_at
FROM serving_items
WHERE created_at BETWEEN '2025-04-01' AND '2025-11-28' AND status = '완료' AND customer_name LIKE '%재단%'
QUALIFY rank <= 50
