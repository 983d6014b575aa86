WITH cells AS (
    SELECT 'usage_sheet' AS sheet, column_name, cell
    FROM usage_sheet UNPIVOT (cell FOR column_name IN (extract_date, mail_count, usage_bytes, active_users))
    UNION ALL
    SELECT 'contract_sheet', column_name, cell
    FROM contract_sheet UNPIVOT (cell FOR column_name IN (contract_gb, contract_users, open_date, contract_date))
    UNION ALL
    SELECT 'contact_sheet', 'is_current_contact', is_current_contact FROM contact_sheet
), rewritten AS (
    SELECT *,
        regexp_extract(replace(cell, ',', ''), '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS digits,
        regexp_replace(cell, '^(\d\d)\.[\s\v]*(\d\d?)\.[\s\v]*(\d\d?)$', '20\1-\2-\3') AS dashed
    FROM cells
    WHERE trim(cell, ' ') <> ''
)
SELECT sheet, column_name, cell, count(*) AS n_rows
FROM rewritten
WHERE NOT CASE
    WHEN column_name = 'extract_date'
        THEN regexp_full_match(cell, '\d\d\.[\s\v]*(0?[1-9]|1[0-2])\.[\s\v]*\d\d?|\d{4}-(0?[1-9]|1[0-2])')
    WHEN column_name IN ('open_date', 'contract_date')
        THEN regexp_full_match(dashed, '\d{4}-\d\d?-\d\d?') AND coalesce(year(try_cast(dashed AS DATE)), 0) > 0
    WHEN column_name = 'is_current_contact'
        THEN lower(trim(cell, ' ')) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
    WHEN column_name = 'usage_bytes' THEN try_cast(digits AS BIGINT) IS NOT NULL
    ELSE try_cast(digits AS INTEGER) IS NOT NULL
END
GROUP BY ALL
