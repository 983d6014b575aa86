SELECT reply_date, count(*) AS n_replies,
    count(*) FILTER (vote = 'like') AS n_likes,
    count(*) FILTER (vote = 'dislike') AS n_dislikes,
    100 * n_likes / nullif(n_likes + n_dislikes, 0) AS like_pct
FROM (
    SELECT (arg_min(ts, seq) FILTER (op = 'message' AND msg_type = 'ai'))::DATE AS reply_date,
        arg_max(content, seq) FILTER (op = 'feedback' AND content IN ('like', 'dislike')) AS vote
    FROM log_entries
    WHERE message_id IS NOT NULL
    GROUP BY conv_id, message_id
)
WHERE reply_date IS NOT NULL
GROUP BY reply_date
