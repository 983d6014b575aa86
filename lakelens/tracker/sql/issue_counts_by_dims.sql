SELECT row_number() OVER (ORDER BY count(*) DESC, customer_name, issue_type, engineer)::INTEGER AS rank,
    customer_name, issue_type, engineer, count(*) AS issue_cnt
FROM (SELECT *, unnest(if(assignees = [], [NULL], assignees)) AS engineer FROM serving_items)
WHERE created_at BETWEEN '2025-01-01' AND '2025-12-31'
GROUP BY customer_name, issue_type, engineer
QUALIFY rank <= 10
