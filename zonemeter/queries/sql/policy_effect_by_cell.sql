WITH cases AS (
    SELECT distribution, memory, policy, count(*) AS n, avg(100 * hit_rate) AS mean, var_samp(100 * hit_rate) AS spread
    FROM summary GROUP BY ALL
)
SELECT distribution, memory, lru.n AS n_lru, lfu.n AS n_lfu, lfu.mean - lru.mean AS diff_points,
    sqrt(lru.spread / lru.n + lfu.spread / lfu.n) AS std_error
FROM cases lru JOIN cases lfu USING (distribution, memory) WHERE lru.policy = 'lru' AND lfu.policy = 'lfu'
