-- Serving items with the whole days that they took, which is null unless they are resolved.
SELECT *,
    CASE WHEN state = 'CLOSED' THEN trunc(date_diff('millisecond', created_at, closed_at) / 86400000)::BIGINT END
        AS days_taken
FROM serving_items
