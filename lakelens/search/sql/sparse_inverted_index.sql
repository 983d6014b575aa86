SELECT term_index, count(*) AS n_chunks, count(DISTINCT doc_uid) AS n_docs,
    sum(weight) AS total_weight, max(weight) AS max_weight,
    first(chunk_uid ORDER BY weight DESC, chunk_uid) AS top_chunk_uid
FROM (SELECT term_index, chunk_uid, doc_uid, count(*)::DOUBLE AS weight FROM chunk_terms GROUP BY ALL)
GROUP BY term_index
