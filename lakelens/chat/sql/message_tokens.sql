WITH messages AS (
    SELECT * FROM log_entries WHERE op = 'message'
), calls AS (
    SELECT conv_id, seq, unnest(tool_calls) AS c FROM messages
), texts AS (
    SELECT conv_id, seq, true AS is_content, content AS text FROM messages
    UNION ALL
    SELECT conv_id, seq, false, c.name FROM calls
    UNION ALL
    SELECT conv_id, seq, false, array_to_string(
        [if(p IN (',', ':'), p || ' ', p) FOR p IN regexp_extract_all(c.args, '"(?:[^"\\]|\\.)*"|\S')], ''
    )
    FROM calls
    WHERE json_valid(c.args) AND regexp_matches(c.args, '^\s*\{')
), costs AS (
    SELECT *,
        length(regexp_replace(text, '[^가-힣]', '', 'g')) // 2
            + length(regexp_replace(text, '[가-힣]', '', 'g')) // 4 + 1 AS cost
    FROM texts
    WHERE text <> ''
)
SELECT conv_id, seq, msg_type,
    coalesce(sum(cost) FILTER (is_content), 0)::BIGINT AS content_tokens,
    coalesce(sum(cost) FILTER (NOT is_content), 0)::BIGINT AS call_tokens,
    coalesce(sum(cost), 0)::BIGINT AS tokens
FROM messages
LEFT JOIN costs USING (conv_id, seq)
GROUP BY ALL
