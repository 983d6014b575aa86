WITH messages AS (
    SELECT * FROM log_entries
    WHERE op = 'message' AND message_id IS NOT NULL
        AND conv_id NOT IN (SELECT conv_id FROM log_entries WHERE op = 'delete')
    QUALIFY seq = min(seq) OVER (PARTITION BY conv_id, message_id)
)
SELECT m.conv_id, m.message_id, m.seq, m.msg_type,
    if(e.seq IS NULL, m.content, e.content) AS content,
    if(e.seq IS NULL, coalesce(len(m.blocks), 0), 0)::INTEGER AS n_blocks,
    count(e.seq) OVER (PARTITION BY m.conv_id, m.message_id) AS n_edits,
    coalesce(e.ts, m.ts) AS updated_at
FROM messages m
LEFT JOIN log_entries e ON e.op = 'edit' AND e.conv_id = m.conv_id AND e.message_id = m.message_id AND e.seq > m.seq
QUALIFY row_number() OVER (PARTITION BY m.conv_id, m.message_id ORDER BY e.seq DESC) = 1
