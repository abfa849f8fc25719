WITH rates AS (
    SELECT coalesce(distribution, '_all') AS d, coalesce(policy, '_all') AS p, coalesce(memory, '_all') AS m,
        count(*) AS n_experiments, sum(hits)::BIGINT AS hits, sum(misses)::BIGINT AS misses,
        avg(hit_rate) AS mean_hit_rate
    FROM summary GROUP BY CUBE (distribution, policy, memory) HAVING count(*) > 0
),
tails AS (
    SELECT coalesce(distribution, '_all') AS d, coalesce(policy, '_all') AS p, coalesce(memory, '_all') AS m,
        quantile_cont(latency, 0.95) AS p95
    FROM answered WHERE outcome = 'MISS' GROUP BY CUBE (distribution, policy, memory)
)
SELECT d AS distribution, p AS policy, m AS memory, n_experiments, hits, misses,
    hits / (hits + misses) AS pooled_hit_rate, mean_hit_rate, coalesce(p95, 0) AS p95_miss
FROM rates LEFT JOIN tails USING (d, p, m)
