SELECT customer_name,
    count(*) FILTER (outcome = 'met') AS n_met,
    count(*) FILTER (outcome = 'breached') AS n_breached,
    count(*) FILTER (outcome = 'pending') AS n_pending,
    100 * n_met / nullif(n_met + n_breached, 0) AS compliance_pct
FROM (
    SELECT customer_name,
        CASE
            WHEN days_taken IS NOT NULL THEN if(closed_at <= created_at + to_days(target), 'met', 'breached')
            ELSE if(TIMESTAMP '2026-01-01' > created_at + to_days(target), 'breached', 'pending')
        END AS outcome
    FROM timed_items
    JOIN (VALUES ('장애', 1), ('버그', 7), ('일반', 7), ('개선', 30)) t (issue_type, target) USING (issue_type)
)
GROUP BY customer_name
