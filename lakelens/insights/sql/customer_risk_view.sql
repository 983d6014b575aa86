SELECT customer_name, contract_status, storage_state, seats_state,
    count(project_item_id) AS n_items,
    count(*) FILTER (state = 'OPEN') AS n_open,
    count(*) FILTER (
        issue_type = '장애' AND created_at >= DATE '2026-01-01' - 90 AND created_at < DATE '2026-01-01'
    ) AS n_recent_incidents,
    max(created_at) AS last_created_at,
    'OVER' IN (storage_state, seats_state) OR n_recent_incidents >= 2 AS at_risk
FROM contract_headroom
LEFT JOIN serving_items USING (customer_name)
GROUP BY customer_name, contract_status, storage_state, seats_state
