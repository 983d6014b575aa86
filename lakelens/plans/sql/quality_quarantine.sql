WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM bronze_records
), failures AS (
    SELECT row_no, checked[1] AS rule
    FROM (SELECT row_no, unnest(times) AS checked FROM numbered)
    LEFT JOIN parsed_times ON text = checked[2]
    WHERE instant IS NULL
    UNION ALL
    SELECT row_no, 'bad_state' FROM numbered WHERE NOT has_state
)
SELECT entity, record_id, ingest_date, list(rule ORDER BY rule) AS failed_rules
FROM numbered
JOIN failures USING (row_no)
GROUP BY row_no, entity, record_id, ingest_date
