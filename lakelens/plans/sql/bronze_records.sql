-- Every bronze tracker row with the fields that the quality rules check; a field that it lacks is valid.
SELECT 'issues' AS entity, issue_id::VARCHAR AS record_id, ingest_date,
    [('bad_created_at', created_at), ('bad_updated_at', updated_at)] AS times,
    coalesce(upper(trim(state, ' ')) IN ('OPEN', 'CLOSED'), false) AS has_state
FROM raw_issues
UNION ALL
SELECT 'pull_requests', pr_id::VARCHAR, ingest_date, [('bad_created_at', created_at), ('bad_updated_at', updated_at)],
    coalesce(upper(trim(state, ' ')) IN ('OPEN', 'CLOSED', 'MERGED'), false)
FROM raw_pull_requests
UNION ALL
SELECT 'comments', comment_id::VARCHAR, ingest_date, [('bad_created_at', created_at), ('bad_updated_at', updated_at)],
    true
FROM raw_comments
UNION ALL
SELECT 'project_items', project_item_id::VARCHAR, ingest_date, [('bad_updated_at', updated_at)], true
FROM raw_project_items
UNION ALL
SELECT 'timeline', event_uid, ingest_date, [('bad_created_at', created_at)], true FROM raw_timeline
