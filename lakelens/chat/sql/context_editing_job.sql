WITH messages AS (
    SELECT t.*, tool_name, tool_call_id, content, sum(tokens) OVER (PARTITION BY conv_id) AS total,
        t.msg_type IS NOT DISTINCT FROM 'tool' AND tool_name IS DISTINCT FROM 'write_todos' AS is_candidate
    FROM message_tokens t
    JOIN log_entries USING (conv_id, seq)
), kept AS (
    SELECT * FROM messages WHERE is_candidate
    QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY seq DESC) <= 3
)
SELECT conv_id, seq, msg_type, tool_name, tool_call_id,
    if(cleared, '[이전 호출 결과 생략됨]', content) AS content, if(cleared, 6, tokens) AS tokens, cleared
FROM (
    SELECT *, total > 7000 AND is_candidate AND NOT EXISTS (
        SELECT 1 FROM kept k WHERE k.conv_id = m.conv_id AND k.tool_call_id IS NOT DISTINCT FROM m.tool_call_id
    ) AS cleared
    FROM messages m
)
