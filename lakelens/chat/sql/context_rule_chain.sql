WITH after_first AS (
    SELECT *, sum(tokens) OVER (PARTITION BY conv_id) AS total,
        first_value(tool_call_id) OVER (PARTITION BY conv_id ORDER BY msg_type = 'tool' DESC, seq DESC) AS kept_id
    FROM context_editing_job
), after_second AS (
    SELECT *, total > 500 AND msg_type = 'tool' AND tool_call_id IS DISTINCT FROM kept_id AS cleared_now
    FROM after_first
)
SELECT conv_id, total_tokens AS tokens_before, total::BIGINT AS tokens_after_first,
    sum(if(cleared_now, 6, tokens))::BIGINT AS tokens_after_second,
    over_budget::INTEGER + (total > 500)::INTEGER AS n_rules_fired,
    count(*) FILTER (cleared OR cleared_now) AS n_cleared
FROM after_second
JOIN conversation_token_budget USING (conv_id)
GROUP BY conv_id, total_tokens, total, over_budget
