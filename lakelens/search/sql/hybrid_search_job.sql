WITH fused AS (
    SELECT *, 0.6 * coalesce(dense_score, 0) + 0.4 * coalesce(sparse_score, 0) AS score
    FROM search_candidates
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_uid) <= prefetch
), per_document AS (
    SELECT * FROM fused
    QUALIFY row_number() OVER (PARTITION BY request_id, doc_uid ORDER BY score DESC, chunk_uid) = 1
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_uid)::INTEGER AS rank,
    chunk_uid, doc_uid, doc_type, repo, chunk_index, score,
    concat(
        regexp_replace(
            replace(left(chunk_text, 200), chr(10), ' '), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ),
        CASE WHEN length(chunk_text) > 200 THEN '...' END
    ) AS preview
FROM per_document
JOIN chunk_vectors USING (chunk_uid, doc_uid)
QUALIFY rank <= top_k
