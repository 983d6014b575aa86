SELECT count(*) AS n_items, avg(days_taken) AS avg_days, min(days_taken) AS min_days, max(days_taken) AS max_days
FROM timed_items
WHERE state = 'CLOSED' AND closed_at BETWEEN '2025-01-01' AND '2025-12-31'
HAVING count(*) > 0
