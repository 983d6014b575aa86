SELECT DISTINCT try_cast(args ->> 'issue_number' AS BIGINT) AS issue_number,
    CASE WHEN json_type(args, '$.repo') = 'VARCHAR' THEN nullif(args ->> 'repo', '') END AS asked_repo
FROM (
    SELECT CASE WHEN c.name = 'issue_detail' AND json_valid(c.args) THEN c.args::JSON END AS args
    FROM (SELECT unnest(tool_calls) AS c FROM chat_log)
)
WHERE json_type(args, '$.issue_number') IN ('BIGINT', 'UBIGINT') AND issue_number IS NOT NULL
