SELECT
    trim(domain_name, ' ') AS domain,
    trim(contact_name, ' ') AS contact_name,
    trim(email, ' ') AS email,
    CASE
        WHEN lower(trim(is_current_contact, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(is_current_contact, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS is_current_contact
FROM contact_sheet
WHERE trim(domain_name, ' ') <> ''
