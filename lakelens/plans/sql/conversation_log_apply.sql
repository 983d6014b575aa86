SELECT conv_id, message_id, row_number() OVER (PARTITION BY conv_id ORDER BY seq) AS message_no,
    msg_type, content, n_blocks, n_edits, updated_at
FROM live_messages
