SELECT channel, customer_name, issue_type, count(*) AS n_items,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share_pct,
    count(*) FILTER (status = '신규') AS n_new,
    count(*) FILTER (status = '진행중') AS n_in_progress,
    count(*) FILTER (status = '보류') AS n_on_hold,
    count(*) FILTER (status = '완료') AS n_done,
    avg(days_taken) AS avg_days,
    first(project_item_id ORDER BY created_at DESC, project_item_id) FILTER (state = 'OPEN')
        AS newest_open_item_id
FROM timed_items
GROUP BY channel, customer_name, issue_type
