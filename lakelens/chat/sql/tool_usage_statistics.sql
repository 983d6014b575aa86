WITH results AS (
    SELECT conv_id, seq, tool_name, tool_call_id, tokens
    FROM message_tokens t JOIN log_entries USING (conv_id, seq)
    WHERE t.msg_type = 'tool'
), calls AS (
    SELECT c.name AS tool_name,
        coalesce(json_valid(c.args) AND regexp_matches(c.args, '^\s*\{'), false) AS is_sound,
        EXISTS (
            SELECT 1 FROM results r WHERE r.conv_id = m.conv_id AND r.tool_call_id = c.id AND r.seq > m.seq
        ) AS is_answered
    FROM (SELECT conv_id, seq, unnest(tool_calls) AS c FROM log_entries WHERE op = 'message') m
)
SELECT tool_name, count(is_sound) AS n_calls,
    count(*) FILTER (NOT is_sound) AS n_bad_arguments,
    count(*) FILTER (NOT is_answered) AS n_unanswered,
    count(tokens) AS n_results, coalesce(sum(tokens), 0)::BIGINT AS result_tokens, max(tokens) AS max_result_tokens
FROM (SELECT * FROM calls UNION ALL BY NAME SELECT * FROM results)
GROUP BY tool_name
