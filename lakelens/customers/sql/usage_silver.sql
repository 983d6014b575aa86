SELECT usage_month, domain,
    max(mail_count) AS mail_count, max(usage_bytes) AS usage_bytes, max(active_users) AS active_users
FROM typed_usage
GROUP BY ALL
