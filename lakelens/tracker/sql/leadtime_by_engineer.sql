SELECT engineer, count(*) AS cnt, avg(closed_at::DATE - created_at::DATE) AS avg_days
FROM (SELECT *, unnest(if(assignees = [], [NULL], assignees)) AS engineer FROM serving_items)
WHERE status = '완료' AND year(closed_at) = 2025
GROUP BY ALL
