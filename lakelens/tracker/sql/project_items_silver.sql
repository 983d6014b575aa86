SELECT project_item_id, issue_id,
    nullif(trim(status, ' '), '') AS status,
    nullif(trim(customer_name, ' '), '') AS customer_name,
    nullif(trim(issue_type, ' '), '') AS issue_type,
    nullif(trim(channel, ' '), '') AS channel,
    nullif(trim(platform, ' '), '') AS platform,
    u.instant AS updated_at, ingest_date
FROM raw_project_items r
JOIN parsed_times u ON u.text = r.updated_at AND u.instant IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_item_id ORDER BY u.instant DESC, ingest_date DESC, u.text DESC
) = 1
