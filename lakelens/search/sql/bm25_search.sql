WITH sizes AS (
    SELECT count(*) AS n, (SELECT count(*) FROM chunk_terms) / count(*) AS avgdl FROM chunk_vectors
), counts AS (
    SELECT chunk_uid, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df,
        sum(count(*)) OVER (PARTITION BY chunk_uid)::DOUBLE AS dl
    FROM chunk_terms
    GROUP BY chunk_uid, token
), scored AS (
    SELECT request_id, chunk_uid, top_k,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT DISTINCT request_id, token FROM request_terms)
    JOIN (SELECT *, (SELECT n FROM sizes) AS n, (SELECT avgdl FROM sizes) AS avgdl FROM counts) USING (token)
    JOIN eligible_chunks USING (request_id, chunk_uid)
    GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, chunk_uid)::INTEGER AS rank,
    chunk_uid, score
FROM scored
QUALIFY rank <= top_k
