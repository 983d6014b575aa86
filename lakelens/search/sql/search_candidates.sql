SELECT request_id, chunk_uid, doc_uid, d.score AS dense_score, s.score AS sparse_score, top_k, prefetch
FROM dense_search d
FULL JOIN sparse_search s USING (request_id, chunk_uid, doc_uid)
JOIN answerable_requests USING (request_id)
