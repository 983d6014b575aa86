SELECT *, 100 * n_items / max(n_items) OVER (PARTITION BY created_year) AS share_pct
FROM (
    SELECT created_year,
        concat_ws(
            ',',
            CASE grouping(channel) WHEN 0 THEN 'channel' END,
            CASE grouping(platform) WHEN 0 THEN 'platform' END,
            CASE grouping(issue_type) WHEN 0 THEN 'issue_type' END
        ) AS grouped_by,
        channel, platform, issue_type, count(*) AS n_items
    FROM (SELECT *, year(created_at)::INTEGER AS created_year FROM serving_items)
    GROUP BY created_year, CUBE (channel, platform, issue_type)
)
