SELECT quarter_start, issue_type,
    row_number() OVER (PARTITION BY quarter_start, issue_type ORDER BY count(*) DESC, keyword)::INTEGER AS rank,
    keyword, count(*) AS n_items
FROM (SELECT *, date_trunc('quarter', created_at)::DATE AS quarter_start FROM item_keywords)
GROUP BY quarter_start, issue_type, keyword
QUALIFY rank <= 10
