SELECT s.*,
    100 * (current_value::DOUBLE - previous_value) / previous_value AS growth_pct,
    (
        SELECT min(customer_name) FROM contracts_silver c WHERE c.domain = s.domain AND contract_status = 'ACTIVE'
    ) AS customer_name
FROM (
    SELECT domain, usage_month, measure,
        lag(usage_month) OVER w AS previous_month, lag(current_value) OVER w AS previous_value, current_value
    FROM (
        SELECT domain, usage_month,
            unnest(['mail_count', 'usage_bytes', 'active_users']) AS measure,
            unnest([mail_count, usage_bytes, active_users]) AS current_value
        FROM usage_silver
        WHERE regexp_full_match(usage_month, '\d{4}-(0[1-9]|1[0-2])')
    )
    WINDOW w AS (PARTITION BY domain, measure ORDER BY usage_month)
) s
WHERE previous_value > 0 AND current_value::HUGEINT * 2 >= previous_value::HUGEINT * 3
