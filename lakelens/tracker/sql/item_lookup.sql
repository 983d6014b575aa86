SELECT a.issue_number, asked_repo, project_item_id IS NOT NULL AS found, project_item_id, repo, title, status,
    customer_name, assignee, created_at, closed_at, left(body, 500) AS body
FROM detail_requests a
LEFT JOIN serving_items s ON s.issue_number = a.issue_number AND s.repo = coalesce(asked_repo, s.repo)
QUALIFY row_number() OVER (PARTITION BY a.issue_number, asked_repo ORDER BY project_item_id) = 1
