SELECT request_id, status, count(rank)::INTEGER AS result_count,
    coalesce(list(doc_uid ORDER BY rank) FILTER (rank IS NOT NULL), []) AS doc_uids,
    coalesce(list(score ORDER BY rank) FILTER (rank IS NOT NULL), []) AS scores
FROM validated_requests
LEFT JOIN hybrid_search_job USING (request_id)
GROUP BY request_id, status
