SELECT * EXCLUDE (labels, assignees) FROM current_issues
