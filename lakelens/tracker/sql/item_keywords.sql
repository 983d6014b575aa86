-- Each serving item with each of its tokens that is in at most a tenth of all items.
SELECT *
FROM (
    SELECT created_at, issue_type, customer_name,
        unnest(list_distinct(regexp_extract_all(lower(concat(title, ' ', body)), '[0-9a-z가-힣_#@]+'))) AS keyword
    FROM serving_items
)
QUALIFY count(*) OVER (PARTITION BY keyword) * 10 <= (SELECT count(*) FROM serving_items)
