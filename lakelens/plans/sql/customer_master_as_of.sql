SELECT as_of, customer_name, snapshot_date, c.domain, contract_status, usage_month AS latest_usage_month,
    max(usage_bytes) AS latest_usage_bytes, max(active_users) AS latest_active_users
FROM (
    SELECT *, unnest(['2025-07-01', '2025-11-15']::DATE[]) AS as_of,
        unnest(['2025-07-01', '2025-10-01']::DATE[]) AS snapshot_date
    FROM current_contracts
) c
LEFT JOIN typed_usage u ON u.domain = c.domain AND ingest_date <= snapshot_date
GROUP BY as_of, customer_name, snapshot_date, c.domain, contract_status, usage_month
QUALIFY row_number() OVER (PARTITION BY as_of, customer_name ORDER BY usage_month DESC) = 1
