WITH incidents AS (
    SELECT *, count(*) OVER (PARTITION BY customer_name) AS n_incidents
    FROM serving_items
    WHERE issue_type = '장애' AND customer_name IS NOT NULL
        AND created_at >= '2025-10-01' AND created_at < '2026-01-01'
), discussions AS (
    SELECT parent_id AS issue_id, count(*) OVER (PARTITION BY parent_id) AS n, author, body
    FROM comments_silver
    WHERE parent_type = 'ISSUE'
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY created_at DESC, comment_id DESC) = 1
)
SELECT dense_rank() OVER (ORDER BY n_incidents DESC, customer_name)::INTEGER AS customer_rank,
    customer_name, n_incidents, project_item_id, repo, issue_number, title, status, created_at,
    coalesce(d.n, 0) AS n_comments, d.author AS last_comment_author, d.body AS last_comment_body
FROM incidents
LEFT JOIN discussions d USING (issue_id)
QUALIFY customer_rank <= 10
