SELECT * EXCLUDE (labels) FROM current_pull_requests
