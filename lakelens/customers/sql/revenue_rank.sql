SELECT customer_name, domain, csp, contract_gb, contract_users,
    dense_rank() OVER (ORDER BY contract_gb DESC NULLS LAST)::INTEGER AS revenue_rank,
    CASE WHEN revenue_rank <= 10 THEN 'Top 10' WHEN revenue_rank <= 50 THEN 'Top 50' ELSE 'Others' END
        AS revenue_tier
FROM contracts_silver
WHERE contract_status = 'ACTIVE'
