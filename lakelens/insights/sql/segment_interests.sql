SELECT public_sector_type,
    row_number() OVER (
        PARTITION BY public_sector_type ORDER BY count(DISTINCT customer_name) DESC, count(*) DESC, keyword
    )::INTEGER AS rank,
    keyword, count(DISTINCT customer_name) AS n_customers, count(*) AS n_items
FROM item_keywords
JOIN current_contracts USING (customer_name)
GROUP BY public_sector_type, keyword
QUALIFY rank <= 10
