SELECT request_id, cache_key, arrived_at FROM requests r
WHERE NOT EXISTS (
    SELECT 1 FROM accepted m WHERE m.cache_key = r.cache_key AND us - epoch_us(arrived_at) BETWEEN 0 AND 6000000
)
