SELECT *, 100 * n_items / sum(n_items) OVER (PARTITION BY axis) AS share_pct
FROM (
    SELECT axis, row_number() OVER (PARTITION BY axis ORDER BY count(*) DESC, category)::INTEGER AS rank,
        category, count(*) AS n_items
    FROM (
        SELECT unnest(['customer', 'type', 'assignee', 'status']) AS axis,
            unnest([customer_name, issue_type, assignee, status]) AS category
        FROM serving_items
        WHERE created_at BETWEEN '2025-01-01' AND '2025-12-31'
    )
    GROUP BY axis, category
)
WHERE rank <= 20
