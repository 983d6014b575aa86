SELECT customer_name, domain, contract_status, csp, public_sector_type,
    contract_gb, contract_users, open_date, contract_date
FROM contracts_silver
QUALIFY row_number() OVER (
    PARTITION BY customer_name
    ORDER BY contract_date DESC, open_date DESC, contract_gb DESC, contract_users DESC,
        domain DESC, contract_status DESC, csp DESC, public_sector_type DESC
) = 1
