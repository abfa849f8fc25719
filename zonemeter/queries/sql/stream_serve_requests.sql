WITH RECURSIVE valid AS (SELECT * FROM checked_requests WHERE status = 'ok'),
writes AS (
    SELECT cache_key, min(arrived_at) AS computed_at FROM valid GROUP BY 1
    UNION ALL
    SELECT cache_key, min(arrived_at) FROM writes JOIN valid USING (cache_key)
    WHERE epoch_us(arrived_at) >= epoch_us(computed_at) + 60000000 GROUP BY 1
)
SELECT request_id, v.cache_key,
    if(row_number() OVER (PARTITION BY v.cache_key, computed_at ORDER BY arrived_at, request_id) = 1, 'miss', 'hit')
        AS outcome,
    computed_at, n
FROM valid v
ASOF JOIN writes w ON w.cache_key = v.cache_key AND arrived_at >= computed_at
JOIN answers a ON a.cache_key = v.cache_key
UNION ALL
SELECT request_id, cache_key, 'error', NULL, NULL FROM checked_requests WHERE status <> 'ok'
