SELECT date_trunc('quarter', created_at)::DATE AS quarter_start, customer_name, issue_type,
    count(*) AS n_issues, count(days_taken) AS n_closed, avg(days_taken) AS avg_days,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (SELECT DISTINCT issue_id, customer_name, issue_type, created_at, days_taken FROM timed_items)
WHERE customer_name IS NOT NULL AND issue_type IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
