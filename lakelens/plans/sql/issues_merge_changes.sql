SELECT issue_id,
    CASE
        WHEN t.state IS NULL THEN 'inserted'
        WHEN c.ingest_date > '2025-10-02' THEN 'updated'
        WHEN issue_id IN (SELECT issue_id FROM valid_issues WHERE ingest_date > '2025-10-02') THEN 'stale'
        ELSE 'untouched'
    END AS action,
    t.state AS previous_state, c.state, c.title, c.updated_at, c.ingest_date
FROM current_issues c
LEFT JOIN (
    SELECT issue_id, first(state ORDER BY updated_at DESC, ingest_date DESC, updated_at_text DESC) AS state
    FROM valid_issues
    WHERE ingest_date <= '2025-10-02'
    GROUP BY issue_id
) t USING (issue_id)
