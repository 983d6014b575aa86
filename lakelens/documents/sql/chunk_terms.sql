-- Every token of every chunk with its index. 551616 is 2^64 modulo a million.
SELECT chunk_uid, doc_uid, token,
    (
        (('0x' || md5(token)[:16])::UBIGINT % 1000000 * 551616 + ('0x' || md5(token)[17:])::UBIGINT % 1000000)
            % 1000000
    )::INTEGER AS term_index
FROM (
    SELECT chunk_uid, doc_uid, unnest(regexp_extract_all(lower(chunk_text), '[0-9a-z가-힣_#@]+')) AS token
    FROM chunk_vectors
)
