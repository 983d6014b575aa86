SELECT 'ISSUE' AS item_type, * RENAME (issue_id AS item_id) FROM current_issues
UNION ALL BY NAME
SELECT 'PR' AS item_type, * RENAME (pr_id AS item_id), []::VARCHAR[] AS assignees FROM current_pull_requests
