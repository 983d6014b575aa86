SELECT event_uid, upper(trim(parent_type, ' ')) AS parent_type, parent_id, event_type, detail,
    c.instant AS created_at, c.instant::DATE AS created_date, ingest_date
FROM raw_timeline r
JOIN parsed_times c ON c.text = r.created_at AND c.instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY ingest_date DESC) = 1
