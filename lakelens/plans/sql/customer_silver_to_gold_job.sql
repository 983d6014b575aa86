SELECT *, DATE '2026-01-01' AS snapshot_date FROM customer_master
