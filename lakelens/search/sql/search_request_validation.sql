SELECT request_id, v.status, v.top_k, a.prefetch,
    CASE WHEN v.status = 'accepted'
        THEN (SELECT count(*) FROM eligible_chunks e WHERE e.request_id = v.request_id)
    END AS n_eligible
FROM validated_requests v
LEFT JOIN answerable_requests a USING (request_id)
