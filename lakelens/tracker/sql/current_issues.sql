SELECT * EXCLUDE (updated_at_text)
FROM valid_issues
QUALIFY row_number() OVER (
    PARTITION BY issue_id ORDER BY updated_at DESC, ingest_date DESC, updated_at_text DESC
) = 1
