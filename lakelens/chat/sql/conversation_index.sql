SELECT conv_id, first(content ORDER BY seq) FILTER (op = 'create') AS title,
    min(ts) AS created_at, max(ts) AS updated_at, count(*) FILTER (is_listed) AS n_messages,
    coalesce(list(message_id ORDER BY seq) FILTER (is_listed), []) AS message_ids
FROM (
    SELECT *,
        op = 'message' AND message_id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY conv_id, op, message_id)
            AS is_listed
    FROM log_entries
)
GROUP BY conv_id
HAVING NOT bool_or(op = 'delete')
