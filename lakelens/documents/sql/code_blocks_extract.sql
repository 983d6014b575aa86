WITH lines AS (
    SELECT doc_uid, regexp_replace(unnest(parts), '\r$', '') AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_uid, string_split(text, chr(10)) AS parts FROM documents_assemble)
), counted AS (
    SELECT *, starts_with(line, '```') AS is_fence,
        count(*) FILTER (starts_with(line, '```')) OVER (PARTITION BY doc_uid ORDER BY line_no) AS fences
    FROM lines
)
SELECT doc_uid, ((fences - 1) // 2)::INTEGER AS block_index,
    nullif(trim(arg_min(line, line_no)[4:], ' '), '') AS language,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_fence), '') AS code,
    count(*) FILTER (is_fence) = 2 AS closed
FROM counted
WHERE is_fence OR fences % 2 = 1
GROUP BY 1, 2
