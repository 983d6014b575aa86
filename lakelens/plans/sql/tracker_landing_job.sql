SELECT entity, ingest_date AS landing_date, count(*) AS n_lines, count(DISTINCT record_id) AS n_records
FROM bronze_records
GROUP BY ALL
