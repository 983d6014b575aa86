SELECT request_id,
    CASE
        WHEN regexp_full_match(coalesce(query_text, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'blank_query'
        WHEN coalesce(r.top_k, 5) NOT BETWEEN 1 AND 50 THEN 'bad_top_k'
        WHEN NOT regexp_matches(lower(query_text), '[0-9a-z가-힣_#@]') THEN 'no_tokens'
        WHEN len(dense_vector) = 1024 AND len([x FOR x IN dense_vector IF isfinite(x)]) = 1024 THEN 'accepted'
        ELSE 'bad_vector'
    END AS status,
    coalesce(r.top_k, 5) AS top_k,
    nullif(repo, '') AS repo,
    coalesce([upper(t) FOR t IN doc_types IF t <> ''], []) AS doc_types,
    query_text, dense_vector
FROM search_requests r
