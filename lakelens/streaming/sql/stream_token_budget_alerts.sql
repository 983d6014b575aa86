SELECT conv_id, seq AS crossed_seq, ts AS crossed_at,
    sum(tokens) OVER (PARTITION BY conv_id ORDER BY seq)::BIGINT AS tokens_at_crossing,
    sum(tokens) OVER (PARTITION BY conv_id)::BIGINT AS total_tokens
FROM message_tokens
JOIN log_entries USING (conv_id, seq)
QUALIFY tokens_at_crossing > 7000 AND tokens_at_crossing - tokens <= 7000
