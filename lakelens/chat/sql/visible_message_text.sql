SELECT conv_id, seq, msg_type, len(texts)::INTEGER AS n_blocks,
    array_to_string(texts, chr(10) || chr(10)) AS visible_text
FROM (
    SELECT *, [
        b.text FOR b IN coalesce(blocks, [{'type': 'text', 'text': content}])
        IF b.type IN ('text', 'output_text') AND b.text <> ''
    ] AS texts
    FROM log_entries
    WHERE op = 'message'
)
WHERE len(texts) > 0
