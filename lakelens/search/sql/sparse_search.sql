-- The inner product of two count vectors is the number of matching pairs of tokens.
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, chunk_uid)::INTEGER AS rank,
    chunk_uid, doc_uid, count(*)::DOUBLE AS score
FROM request_terms
JOIN chunk_terms USING (term_index)
JOIN eligible_chunks USING (request_id, chunk_uid, doc_uid)
GROUP BY request_id, chunk_uid, doc_uid, prefetch
QUALIFY rank <= prefetch
