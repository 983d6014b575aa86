SELECT page_id, page.host, page.path, best.name AS rule, coalesce(best.verdict, 'allow') AS verdict
FROM (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
) AS page
LEFT JOIN LATERAL (
    SELECT rule.host || rule.path AS name, rule.verdict
    FROM (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
               ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ) AS rule(host, path, verdict)
    WHERE ends_with('.' || page.host, '.' || rule.host) AND starts_with(page.path, rule.path)
    ORDER BY length(rule.host || rule.path) DESC
    LIMIT 1
) AS best ON true
