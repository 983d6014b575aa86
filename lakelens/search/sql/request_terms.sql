SELECT request_id, token,
    (('0x' || md5(token)[:16])::UBIGINT % 1000000 * 551616 + ('0x' || md5(token)[17:])::UBIGINT % 1000000)
        % 1000000 AS term_index
FROM (
    SELECT request_id, unnest(regexp_extract_all(lower(query_text), '[0-9a-z가-힣_#@]+')) AS token
    FROM answerable_requests
)
