-- Every well-formed time text of the tracker tables, with its UTC instant cut to milliseconds.
SELECT text,
    try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S')
        + to_milliseconds(rpad(regexp_extract(text, '\.(\d{1,3})', 1), 3, '0')::INTEGER)
        - to_minutes(coalesce(
            CASE text[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END
                * (60 * try_cast(text[-5:-4] AS INTEGER) + try_cast(text[-2:] AS INTEGER)),
            0
        )) AS instant
FROM (
    SELECT unnest([created_at, updated_at, closed_at]) AS text FROM raw_issues
    UNION SELECT unnest([created_at, updated_at, closed_at, merged_at]) FROM raw_pull_requests
    UNION SELECT unnest([created_at, updated_at]) FROM raw_comments
    UNION SELECT updated_at FROM raw_project_items
    UNION SELECT created_at FROM raw_timeline
)
WHERE text NOT LIKE '0000%' AND regexp_full_match(
    text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
)
