SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_uid)::INTEGER AS rank,
    chunk_uid, dense_score, sparse_score, score
FROM (
    SELECT *,
        0.6 * coalesce(0.5 + atan(dense_score) / pi(), 0) + 0.4 * coalesce(0.5 + atan(sparse_score) / pi(), 0)
            AS score
    FROM search_candidates
)
QUALIFY rank <= prefetch
