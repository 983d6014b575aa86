SELECT comment_id, upper(trim(parent_type, ' ')) AS parent_type, parent_id,
    lower(trim(author, ' ')) AS author, body,
    c.instant AS created_at, u.instant AS updated_at, c.instant::DATE AS created_date, ingest_date
FROM raw_comments r
JOIN parsed_times c ON c.text = r.created_at AND c.instant IS NOT NULL
JOIN parsed_times u ON u.text = r.updated_at AND u.instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY u.instant DESC, ingest_date DESC, u.text DESC) = 1
