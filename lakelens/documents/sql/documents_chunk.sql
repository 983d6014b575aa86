-- A row is a chunk together with the start of the next, which is null after the last.
WITH RECURSIVE texts AS (
    SELECT doc_id, len(chars) AS size,
        [
            i FOR i IN range(1, len(chars) + 1)
            IF chars[i] = chr(10) OR (chars[i] = ' ' AND chars[i - 1] IN ('.', '!', '?'))
        ] AS boundaries
    FROM (SELECT doc_id, regexp_extract_all(text, '(?s).') AS chars FROM documents WHERE text <> '')
), spans AS (
    SELECT doc_id, -1::BIGINT AS chunk_index, 0::BIGINT AS start, 0::BIGINT AS stop, 0::BIGINT AS next_start
    FROM texts
    UNION ALL
    SELECT doc_id, chunk_index + 1, start, stop,
        CASE WHEN stop < size
            THEN coalesce(list_min([b FOR b IN boundaries IF b >= stop - 540 AND b < stop]), stop - 540)
        END
    FROM (
        SELECT doc_id, chunk_index, size, boundaries, next_start AS start,
            CASE WHEN size - next_start <= 3600 THEN size ELSE coalesce(
                list_max([b FOR b IN boundaries IF b > next_start + 540 AND b <= next_start + 3600]),
                next_start + 3600
            ) END AS stop
        FROM spans JOIN texts USING (doc_id)
        WHERE next_start IS NOT NULL
    )
)
SELECT doc_id, chunk_index, start::INTEGER AS start_offset, stop::INTEGER AS end_offset,
    substring(text, start + 1, stop - start) AS chunk_text
FROM spans JOIN documents USING (doc_id)
WHERE chunk_index >= 0
