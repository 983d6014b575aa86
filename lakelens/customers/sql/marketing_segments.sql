SELECT public_sector_type,
    CASE
        WHEN latest_usage_bytes >= 1e12 THEN 'Enterprise' WHEN latest_usage_bytes >= 1e11 THEN 'Large'
        WHEN latest_usage_bytes >= 1e10 THEN 'Medium' ELSE 'Small'
    END AS usage_tier,
    count(*) AS n_customers,
    count(*) FILTER (contract_status = 'ACTIVE') AS n_active,
    sum(active_contacts)::BIGINT AS active_contacts,
    sum(coalesce(contract_gb, 0))::BIGINT AS total_contract_gb
FROM customer_master
GROUP BY 1, 2
