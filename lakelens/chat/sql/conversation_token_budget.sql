SELECT conv_id, count(*) AS n_messages, sum(tokens)::BIGINT AS total_tokens,
    coalesce(sum(tokens) FILTER (msg_type = 'tool'), 0)::BIGINT AS tool_tokens, sum(tokens) > 7000 AS over_budget
FROM message_tokens
GROUP BY conv_id
