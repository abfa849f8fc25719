SELECT experiment, step, count(*) FILTER (outcome = 'HIT') AS hits, count(*) FILTER (outcome = 'MISS') AS misses,
    hits / count(*) AS hit_rate, sum(hits) OVER so_far / sum(count(*)) OVER so_far AS cumulative_hit_rate
FROM (SELECT *, (us - min(us) OVER (PARTITION BY experiment)) // 10000000 AS step FROM answered WHERE ts IS NOT NULL)
GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY experiment ORDER BY step)
