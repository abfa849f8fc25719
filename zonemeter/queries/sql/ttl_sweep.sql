WITH RECURSIVE known AS (SELECT * FROM requests WHERE query_type IN ('q1', 'q2', 'q3', 'q4', 'q5')),
computed AS (
    SELECT unnest([15, 30, 60, 300, 3600]) AS ttl_s, query_type, cache_key, min(epoch_us(ts)) AS us
        FROM known GROUP BY 2, 3
    UNION ALL
    SELECT ttl_s, query_type, cache_key, min(epoch_us(ts)) FROM computed JOIN known USING (query_type, cache_key)
    WHERE epoch_us(ts) >= us + ttl_s::BIGINT * 1000000 GROUP BY 1, 2, 3
)
SELECT ttl_s, query_type, n_requests, count(*) AS n_computed, 1 - n_computed / n_requests AS repeat_rate
FROM computed JOIN (SELECT query_type, count(*) AS n_requests FROM known GROUP BY 1) USING (query_type)
GROUP BY 1, 2, 3
