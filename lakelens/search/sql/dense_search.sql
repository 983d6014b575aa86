SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_uid)::INTEGER AS rank,
    chunk_uid, doc_uid, score
FROM (
    SELECT e.*, list_inner_product(r.dense_vector::DOUBLE[], c.dense_vector::DOUBLE[]) AS score
    FROM eligible_chunks e
    JOIN answerable_requests r USING (request_id)
    JOIN chunk_vectors c USING (chunk_uid)
    WHERE len(c.dense_vector) = 1024 AND len([x FOR x IN c.dense_vector IF isfinite(x)]) = 1024
)
QUALIFY rank <= prefetch
