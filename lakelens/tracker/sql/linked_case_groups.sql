WITH RECURSIVE cases AS (
    SELECT DISTINCT repo, number FROM all_items
), texts AS (
    SELECT repo, number, unnest([title, body]) AS text FROM all_items
    UNION ALL
    SELECT repo, number, c.body FROM comments_silver c JOIN all_items ON item_type = parent_type AND item_id = parent_id
), mentions AS (
    SELECT t.repo, t.number AS a, c.number AS b
    FROM (SELECT repo, number, unnest(regexp_extract_all(lower(text), '[0-9a-z가-힣_#@]+')) AS token FROM texts) t
    JOIN cases c ON c.repo = t.repo AND token = '#' || c.number
), links AS (
    SELECT repo, a, b FROM mentions UNION SELECT repo, b, a FROM mentions
), reached AS (
    SELECT repo, number, number AS origin FROM cases
    UNION
    SELECT l.repo, b, origin FROM reached r JOIN links l ON l.repo = r.repo AND a = number WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY repo, group_number) AS group_size
FROM (SELECT repo, number, min(origin) AS group_number FROM reached GROUP BY ALL)
