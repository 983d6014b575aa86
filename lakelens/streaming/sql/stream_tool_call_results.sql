SELECT c.response_id, c.call_id, c.tool_name, c.ts AS called_at, o.seq IS NOT NULL AS answered, o.tool_output,
    trunc((epoch_us(o.ts) - epoch_us(c.ts)) / 1000)::BIGINT AS latency_ms
FROM decoded_lines c
LEFT JOIN decoded_lines o
    ON o.chunk_type = 'tool_output' AND o.response_id = c.response_id AND o.call_id = c.call_id AND o.seq > c.seq
WHERE c.chunk_type = 'tool_call' AND c.call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.response_id, c.call_id ORDER BY c.seq, o.seq) = 1
