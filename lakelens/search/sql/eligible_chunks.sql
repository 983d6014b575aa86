SELECT request_id, top_k, prefetch, chunk_uid, doc_uid
FROM answerable_requests r
JOIN chunk_vectors c
    ON (r.repo IS NULL OR r.repo = c.repo) AND (doc_types = [] OR list_contains(doc_types, doc_type))
