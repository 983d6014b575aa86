SELECT customer_name, status, count(*) AS n_items, max(updated_at) AS last_updated_at
FROM project_items_silver
GROUP BY ALL
