WITH located AS (
    SELECT *, coalesce(list_max([i FOR i IN range(1, len(lines) + 1) IF lines[i] NOT LIKE '|%']), 0) + 1 AS head
    FROM (SELECT *, string_split(visible_text, chr(10)) AS lines FROM visible_message_text)
    WHERE msg_type = 'ai' AND lines[-1] LIKE '|%'
), measured AS (
    SELECT *, greatest(len(string_split(lines[head], '|')) - 2, 1)::INTEGER AS n_columns,
        NOT coalesce(regexp_full_match(lines[head + 1], '[-|: ]*-[-|: ]*'), false) AS separator_added
    FROM located
), separated AS (
    SELECT *,
        if(separator_added, lines[:head] || ['|' || repeat(' --- |', n_columns)] || lines[head + 1:], lines) AS whole
    FROM measured
)
SELECT conv_id, seq, n_columns, separator_added,
    greatest(n_columns - (len(string_split(whole[-1], '|')) - 2), 0)::INTEGER AS cells_added,
    array_to_string(whole, chr(10)) || repeat(' |', cells_added) AS repaired_text
FROM separated
