SELECT issue_number, asked_repo, item_id IS NOT NULL AS found, d.* EXCLUDE (number)
FROM detail_requests
LEFT JOIN item_details d ON number = issue_number AND repo = coalesce(asked_repo, repo)
QUALIFY row_number() OVER (PARTITION BY issue_number, asked_repo ORDER BY repo, item_type, item_id) = 1
