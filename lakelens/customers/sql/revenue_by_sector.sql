SELECT public_sector_type, count(*) AS customer_count,
    sum(contract_gb)::BIGINT AS total_contract_gb,
    sum(contract_users)::BIGINT AS total_contract_users
FROM contracts_silver
WHERE contract_status = 'ACTIVE'
GROUP BY ALL
