SELECT c.customer_name, report_month, mail_count, usage_bytes, active_users,
    count(*) FILTER (opened_in = report_month) AS n_opened,
    count(*) FILTER (opened_in = report_month AND issue_type = '장애') AS n_incidents,
    count(days_taken) FILTER (closed_in = report_month) AS n_closed,
    avg(days_taken) FILTER (closed_in = report_month) AS avg_days
FROM (
    SELECT *, unnest([printf('2025-%02d', n) FOR n IN range(1, 13)]) AS report_month FROM current_contracts
) c
LEFT JOIN usage_silver u ON u.domain = c.domain AND usage_month = report_month
LEFT JOIN (
    SELECT *, strftime(created_at, '%Y-%m') AS opened_in, strftime(closed_at, '%Y-%m') AS closed_in FROM timed_items
) i ON i.customer_name = c.customer_name
GROUP BY ALL
