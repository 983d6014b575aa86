-- Each usable usage extract with its month label and numbers.
SELECT
    regexp_replace(
        regexp_replace(extract_date, '^(\d\d)\.[\s\v]*(\d\d?)\.[\s\v]*\d\d?$', '20\1-\2'), '-(\d)$', '-0\1'
    ) AS usage_month,
    trim(domain_name, ' ') AS domain,
    try_cast(digits[1] AS INTEGER) AS mail_count,
    try_cast(digits[2] AS BIGINT) AS usage_bytes,
    try_cast(digits[3] AS INTEGER) AS active_users,
    ingest_date
FROM (
    SELECT *, [
        regexp_extract(replace(cell, ',', ''), '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1)
        FOR cell IN [mail_count, usage_bytes, active_users]
    ] AS digits
    FROM usage_sheet
)
WHERE extract_date IS NOT NULL AND trim(domain_name, ' ') <> ''
