SELECT project_item_id, issue_id, repo, number AS issue_number, title, body, state, status, customer_name,
    issue_type, channel, platform, assignees[1] AS assignee, assignees, created_at, closed_at
FROM project_items_silver
JOIN current_issues USING (issue_id)
