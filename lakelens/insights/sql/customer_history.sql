WITH happenings AS (
    (
        SELECT customer_name, contract_date::TIMESTAMP AS event_at, 1 AS kind,
            {'gb': contract_gb, 'users': contract_users} AS quota
        FROM contracts_silver
        WHERE contract_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_name, contract_date ORDER BY open_date DESC, contract_gb DESC, contract_users DESC
        ) = 1
    )
    UNION ALL BY NAME
    SELECT customer_name, try_cast(usage_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS event_at, 2 AS kind,
        {'bytes': usage_bytes, 'users': active_users} AS used
    FROM current_contracts
    JOIN usage_silver USING (domain)
    WHERE regexp_full_match(usage_month, '20\d\d-(0[1-9]|1[0-2])')
    UNION ALL BY NAME
    SELECT customer_name, created_at AS event_at, 3 AS kind, project_item_id, issue_type, title FROM serving_items
    UNION ALL BY NAME
    SELECT customer_name, greatest(created_at, closed_at) AS event_at, 4 AS kind, project_item_id, issue_type, title
    FROM serving_items
    WHERE state = 'CLOSED'
)
SELECT customer_name, row_number() OVER so_far AS event_no, event_at,
    ['contract', 'usage', 'opened', 'closed'][kind] AS event_type, project_item_id, issue_type, title,
    (last_value(quota IGNORE NULLS) OVER so_far).gb AS contract_gb,
    (last_value(quota IGNORE NULLS) OVER so_far).users AS contract_users,
    (last_value(used IGNORE NULLS) OVER so_far).bytes AS usage_bytes,
    (last_value(used IGNORE NULLS) OVER so_far).users AS active_users,
    (sum([0, 0, 1, -1][kind]) OVER so_far)::BIGINT AS open_items
FROM happenings
SEMI JOIN current_contracts USING (customer_name)
WINDOW so_far AS (PARTITION BY customer_name ORDER BY event_at, kind, project_item_id)
