SELECT c.*,
    (SELECT count(*) FROM contacts_silver p WHERE p.domain = c.domain) AS total_contacts,
    (SELECT count(*) FROM contacts_silver p WHERE p.domain = c.domain AND is_current_contact) AS active_contacts,
    u.usage_month AS latest_usage_month,
    u.usage_bytes AS latest_usage_bytes,
    u.active_users AS latest_active_users
FROM current_contracts c
LEFT JOIN (
    SELECT * FROM usage_silver QUALIFY usage_month = max(usage_month) OVER (PARTITION BY domain)
) u ON u.domain = c.domain
