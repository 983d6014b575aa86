SELECT
    CASE WHEN regexp_full_match(contract_no, '\d+') THEN try_cast(contract_no AS INTEGER) END AS id,
    CASE contract_no WHEN '종료' THEN 'TERMINATED' WHEN '예정' THEN 'SCHEDULED' ELSE 'ACTIVE' END
        AS contract_status,
    trim(customer_name, ' ') AS customer_name,
    trim(domain_name, ' ') AS domain,
    trim(public_sector_type, ' ') AS public_sector_type,
    trim(csp, ' ') AS csp,
    if(contract_gb IS NULL, 0, quotas[1]) AS contract_gb,
    if(contract_users IS NULL, 0, quotas[2]) AS contract_users,
    dates[1] AS open_date,
    coalesce(dates[2], dates[1]) AS contract_date
FROM (
    SELECT *,
        [
            try_cast(regexp_extract(replace(cell, ',', ''), '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INTEGER)
            FOR cell IN [contract_gb, contract_users]
        ] AS quotas,
        [
            try_cast(CASE
                WHEN regexp_full_match(cell, '\d\d\.[\s\v]*\d\d?\.[\s\v]*\d\d?')
                    THEN '20' || regexp_replace(cell, '\.[\s\v]*', '-', 'g')
                WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') AND cell NOT LIKE '0000%' THEN cell
            END AS DATE)
            FOR cell IN [open_date, contract_date]
        ] AS dates
    FROM contract_sheet
    WHERE trim(customer_name, ' ') <> '' AND trim(domain_name, ' ') <> ''
)
