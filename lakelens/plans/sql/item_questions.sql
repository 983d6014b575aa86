WITH calls AS (
    SELECT DISTINCT c.name AS tool, c.args
    FROM (SELECT unnest(tool_calls) AS c FROM chat_log)
    WHERE c.name IN ('projects_list', 'issues_summary', 'kpi_leadtime')
), objects AS (
    SELECT *, CASE WHEN json_valid(args) AND regexp_matches(args, '^\s*\{') THEN args::JSON END AS given,
        ['start_date', 'end_date'] || if(tool = 'projects_list', ['status', 'customer'], ['group_by']) AS text_keys
    FROM calls
), fields AS (
    SELECT *, nullif(given ->> 'start_date', '') AS first_day, nullif(given ->> 'end_date', '') AS last_day,
        nullif(given ->> 'limit', '') AS limit_text, nullif(given ->> 'group_by', '') AS axis
    FROM objects
)
SELECT tool, args, axis,
    coalesce(try_cast(first_day AS DATE)::TIMESTAMP, '-infinity') AS since,
    coalesce(try_cast(last_day AS DATE)::TIMESTAMP, 'infinity') AS until,
    nullif(given ->> 'status', '') AS wanted_status,
    nullif(given ->> 'customer', '') AS piece,
    coalesce(try_cast(limit_text AS INTEGER), 50) AS n_wanted,
    coalesce(
        given IS NOT NULL
        AND list_bool_and([coalesce(json_type(given, '$.' || k), 'NULL') IN ('NULL', 'VARCHAR') FOR k IN text_keys])
        AND list_bool_and([
            d IS NULL OR d IS NOT DISTINCT FROM try_cast(d AS DATE)::VARCHAR AND length(d) = 10
            FOR d IN [first_day, last_day]
        ])
        AND CASE tool
            WHEN 'projects_list' THEN limit_text IS NULL
                OR json_type(given, '$.limit') = 'UBIGINT' AND try_cast(limit_text AS INTEGER) IS NOT NULL
            WHEN 'issues_summary' THEN axis IN ('customer', 'type', 'assignee', 'status')
            ELSE axis IS NULL OR axis IN ('customer', 'type', 'assignee')
        END,
        false
    ) AS is_valid
FROM fields
