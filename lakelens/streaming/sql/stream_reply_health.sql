SELECT date_trunc('hour', ts) AS window_start,
    count(*) AS n_lines,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    count(*) FILTER (chunk_type = 'error') AS n_errors,
    count(*) FILTER (chunk_type = 'tool_call') AS n_tool_calls,
    count(*) FILTER (kind = 'terminator') AS n_terminators
FROM (SELECT DISTINCT * FROM decoded_lines)
GROUP BY ALL
