SELECT axis, category,
    row_number() OVER (PARTITION BY axis ORDER BY avg(days_taken) DESC, category)::INTEGER AS rank,
    count(*) AS n_items, avg(days_taken) AS avg_days, min(days_taken) AS min_days, max(days_taken) AS max_days
FROM (
    SELECT unnest(['customer', 'type', 'assignee']) AS axis,
        unnest([customer_name, issue_type, assignee]) AS category, days_taken
    FROM timed_items
    WHERE state = 'CLOSED' AND closed_at BETWEEN '2025-01-01' AND '2025-12-31'
)
GROUP BY axis, category
