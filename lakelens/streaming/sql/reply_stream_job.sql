SELECT response_id,
    coalesce(string_agg(content, '' ORDER BY seq) FILTER (chunk_type = 'content'), '') AS content,
    count(*) FILTER (chunk_type = 'tool_call') AS n_tool_calls,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    first(error ORDER BY seq) FILTER (chunk_type = 'error') AS error,
    end_seq IS NOT NULL AS terminated,
    coalesce(count(*) FILTER (seq >= 0) = end_seq + 1, false) AS complete
FROM (
    SELECT *, min(seq) FILTER (kind = 'terminator') OVER (PARTITION BY response_id) AS end_seq
    FROM (SELECT DISTINCT * FROM decoded_lines)
)
WHERE seq <= coalesce(end_seq, seq)
GROUP BY response_id, end_seq
