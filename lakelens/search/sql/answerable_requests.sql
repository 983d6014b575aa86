SELECT *, least(50, 3 * top_k) AS prefetch FROM validated_requests WHERE status = 'accepted'
