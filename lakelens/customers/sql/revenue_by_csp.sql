SELECT csp, count(*) AS customer_count,
    sum(contract_gb)::BIGINT AS total_contract_gb,
    sum(contract_users)::BIGINT AS total_contract_users,
    avg(contract_gb) AS avg_contract_gb
FROM contracts_silver
WHERE contract_status = 'ACTIVE'
GROUP BY ALL
