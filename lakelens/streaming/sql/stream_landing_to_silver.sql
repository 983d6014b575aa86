SELECT 'issues' AS entity, issue_id::VARCHAR AS record_id, updated_at AS version_at, ingest_date,
    len(labels) AS n_labels
FROM current_issues
UNION ALL SELECT 'pull_requests', pr_id::VARCHAR, updated_at, ingest_date, len(labels) FROM current_pull_requests
UNION ALL SELECT 'comments', comment_id::VARCHAR, updated_at, ingest_date, 0 FROM comments_silver
UNION ALL SELECT 'project_items', project_item_id::VARCHAR, updated_at, ingest_date, 0 FROM project_items_silver
UNION ALL SELECT 'timeline', event_uid, created_at, ingest_date, 0 FROM timeline_silver
