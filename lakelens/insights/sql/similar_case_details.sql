WITH issue_terms AS (
    SELECT issue_id, repo,
        (('0x' || md5(token)[:16])::UBIGINT % 1000000 * 551616 + ('0x' || md5(token)[17:])::UBIGINT % 1000000)
            % 1000000 AS term_index
    FROM (
        SELECT issue_id, repo,
            unnest(regexp_extract_all(lower(concat(title, ' ', body)), '[0-9a-z가-힣_#@]+')) AS token
        FROM current_issues
    )
), hits AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, issue_id)::INTEGER AS rank,
        issue_id, count(*)::DOUBLE AS score
    FROM request_terms q
    JOIN answerable_requests r USING (request_id)
    JOIN issue_terms i USING (term_index)
    WHERE r.repo IS NULL OR r.repo = i.repo
    GROUP BY request_id, issue_id, top_k
    QUALIFY rank <= top_k
)
SELECT hits.*, repo, number, title, state, lead_time, customer_name, issue_type, n_comments
FROM hits
JOIN item_details ON item_type = 'ISSUE' AND item_id = issue_id
