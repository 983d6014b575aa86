SELECT * EXCLUDE (n_blocks) FROM live_messages
