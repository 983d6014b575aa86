-- Every valid version of every issue, typed.
SELECT issue_id, repo, number, title, body,
    upper(trim(r.state, ' ')) AS state, lower(trim(author, ' ')) AS author,
    c.instant AS created_at, u.instant AS updated_at, x.instant AS closed_at,
    c.instant::DATE AS created_date,
    round(date_diff('millisecond', c.instant, x.instant) / 864000) / 100 AS lead_time,
    ingest_date,
    r.updated_at AS updated_at_text,
    coalesce(list_sort(list_distinct([lower(trim(n, ' ')) FOR n IN labels IF trim(n, ' ') <> ''])), []) AS labels,
    coalesce(list_sort(list_distinct([lower(trim(n, ' ')) FOR n IN assignees IF trim(n, ' ') <> ''])), [])
        AS assignees
FROM raw_issues r
JOIN parsed_times c ON c.text = r.created_at AND c.instant IS NOT NULL
JOIN parsed_times u ON u.text = r.updated_at AND u.instant IS NOT NULL
LEFT JOIN parsed_times x ON x.text = r.closed_at
WHERE upper(trim(r.state, ' ')) IN ('OPEN', 'CLOSED')
