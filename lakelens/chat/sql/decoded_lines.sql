WITH classified AS (
    SELECT *,
        CASE
            WHEN line IS NULL OR NOT starts_with(line, 'data: ') THEN 'ignored'
            WHEN line = 'data: [DONE]' THEN 'terminator'
            WHEN json_valid(line[7:]) AND regexp_matches(line, '^data: \s*\{') THEN 'chunk'
            ELSE 'malformed'
        END AS kind,
        CASE WHEN kind = 'chunk' THEN line[7:] END AS chunk
    FROM reply_lines
), extracted AS (
    SELECT *, [
        CASE WHEN json_type(chunk, '$.' || path) = 'VARCHAR' THEN json_extract_string(chunk, '$.' || path) END
        FOR path IN [
            'type', 'content', 'tool_call.id', 'tool_output.call_id', 'tool_call.name', 'tool_output.content', 'error'
        ]
    ] AS texts
    FROM classified
)
SELECT response_id, seq, make_timestamp(epoch_us(ts)) AS ts, kind, texts[1] AS chunk_type, texts[2] AS content,
    coalesce(texts[3], texts[4]) AS call_id, texts[5] AS tool_name,
    nullif(json_extract(chunk, '$.tool_call.args')::VARCHAR, 'null') AS tool_args,
    texts[6] AS tool_output, texts[7] AS error
FROM extracted
