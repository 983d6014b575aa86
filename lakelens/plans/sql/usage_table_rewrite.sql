SELECT usage_month, count(*) AS n_rows, min(domain) AS min_domain, max(domain) AS max_domain,
    0::BIGINT AS n_unsorted
FROM usage_silver
WHERE regexp_full_match(usage_month, '\d{4}-(0[1-9]|1[0-2])')
GROUP BY usage_month
