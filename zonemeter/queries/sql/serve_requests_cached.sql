WITH RECURSIVE uncovered AS (
    SELECT r.* FROM checked_requests r LEFT JOIN stored_results USING (cache_key)
    WHERE status = 'ok' AND (computed_at IS NULL OR epoch_us(ts) >= epoch_us(computed_at) + 60000000)
),
writes AS (
    SELECT cache_key, min(ts) AS written_at FROM uncovered GROUP BY 1
    UNION ALL
    SELECT cache_key, min(ts) FROM writes JOIN uncovered USING (cache_key)
    WHERE epoch_us(ts) >= epoch_us(written_at) + 60000000 GROUP BY 1
),
misses AS (
    SELECT cache_key, written_at, min(request_id) AS miss_id
    FROM writes JOIN uncovered USING (cache_key) WHERE ts = written_at GROUP BY ALL
)
SELECT request_id, r.cache_key,
    CASE WHEN status <> 'ok' THEN 'error' WHEN request_id = miss_id THEN 'miss' ELSE 'hit' END AS outcome,
    CASE WHEN status = 'ok' THEN coalesce(written_at, s.computed_at) END AS computed_at,
    CASE WHEN request_id = miss_id THEN n END AS n
FROM checked_requests r
ASOF LEFT JOIN misses m ON m.cache_key = r.cache_key AND ts >= written_at
LEFT JOIN stored_results s ON s.cache_key = r.cache_key
LEFT JOIN answers a ON a.cache_key = r.cache_key
