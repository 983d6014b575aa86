SELECT customer_name, domain, contract_status,
    CASE WHEN contract_gb > 0 THEN 100 * latest_usage_bytes::DOUBLE / (contract_gb * 1e9) END AS storage_pct,
    CASE WHEN contract_gb > 0 THEN contract_gb - latest_usage_bytes / 1e9 END AS headroom_gb,
    CASE
        WHEN storage_pct IS NULL THEN 'UNKNOWN' WHEN storage_pct > 100 THEN 'OVER'
        WHEN storage_pct >= 80 THEN 'NEAR' ELSE 'OK'
    END AS storage_state,
    CASE WHEN contract_users > 0 THEN 100 * latest_active_users::DOUBLE / contract_users END AS seats_pct,
    CASE WHEN contract_users > 0 THEN contract_users::BIGINT - latest_active_users END AS headroom_users,
    CASE
        WHEN seats_pct IS NULL THEN 'UNKNOWN' WHEN seats_pct > 100 THEN 'OVER'
        WHEN seats_pct >= 80 THEN 'NEAR' ELSE 'OK'
    END AS seats_state
FROM customer_master
