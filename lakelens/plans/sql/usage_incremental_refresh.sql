SELECT *,
    CASE
        WHEN usage_month IN (SELECT usage_month FROM typed_usage WHERE ingest_date > '2025-07-01')
        THEN DATE '2026-01-01' ELSE DATE '2025-07-01'
    END AS written_on
FROM usage_silver
