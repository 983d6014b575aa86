SELECT 'issue_labels' AS bridge, issue_id AS parent_id, unnest(labels) AS name FROM current_issues
UNION ALL SELECT 'issue_assignees', issue_id, unnest(assignees) FROM current_issues
UNION ALL SELECT 'pr_labels', pr_id, unnest(labels) FROM current_pull_requests
