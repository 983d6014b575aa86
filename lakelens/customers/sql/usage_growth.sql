SELECT domain, usage_month, usage_bytes, active_users, mail_count,
    rates[1] AS usage_growth_rate,
    rates[2] AS user_growth_rate,
    CASE
        WHEN usage_bytes >= 1e12 THEN 'Enterprise' WHEN usage_bytes >= 1e11 THEN 'Large'
        WHEN usage_bytes >= 1e10 THEN 'Medium' ELSE 'Small'
    END AS usage_tier
FROM (
    SELECT *, [
        CASE WHEN s[2] > 0 THEN sign(s[1] - s[2]) * ((abs(s[1] - s[2]) * 20000 + s[2]) // (2 * s[2])) / 100 END
        FOR s IN steps
    ] AS rates
    FROM (
        SELECT *,
            [[usage_bytes, lag(usage_bytes) OVER w], [active_users, lag(active_users) OVER w]]::HUGEINT[][] AS steps
        FROM usage_silver
        WINDOW w AS (PARTITION BY domain ORDER BY usage_month)
    )
)
