SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM chat_log
