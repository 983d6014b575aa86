SELECT chunk_uid, coalesce(indices, []) AS indices, coalesce(weights, []) AS weights
FROM chunk_vectors
LEFT JOIN (
    SELECT chunk_uid, list(term_index ORDER BY term_index) AS indices, list(weight ORDER BY term_index) AS weights
    FROM (SELECT chunk_uid, term_index, count(*)::DOUBLE AS weight FROM chunk_terms GROUP BY ALL)
    GROUP BY ALL
) USING (chunk_uid)
