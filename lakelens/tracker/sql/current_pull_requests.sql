SELECT pr_id, repo, number, title, body,
    if(upper(trim(r.state, ' ')) = 'OPEN', 'OPEN', 'CLOSED') AS state, lower(trim(author, ' ')) AS author,
    c.instant AS created_at, u.instant AS updated_at, x.instant AS closed_at, m.instant AS merged_at,
    c.instant::DATE AS created_date,
    round(date_diff('millisecond', c.instant, coalesce(m.instant, x.instant)) / 864000) / 100 AS lead_time,
    ingest_date,
    coalesce(list_sort(list_distinct([lower(trim(n, ' ')) FOR n IN labels IF trim(n, ' ') <> ''])), []) AS labels
FROM raw_pull_requests r
JOIN parsed_times c ON c.text = r.created_at AND c.instant IS NOT NULL
JOIN parsed_times u ON u.text = r.updated_at AND u.instant IS NOT NULL
LEFT JOIN parsed_times x ON x.text = r.closed_at
LEFT JOIN parsed_times m ON m.text = r.merged_at
WHERE upper(trim(r.state, ' ')) IN ('OPEN', 'CLOSED', 'MERGED')
QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY u.instant DESC, ingest_date DESC, u.text DESC) = 1
