SELECT experiment,
    count(*) FILTER (outcome = 'MISS' AND age IS NULL) AS cold_misses,
    count(*) FILTER (outcome = 'MISS' AND age < 60e6) AS early_misses,
    count(*) FILTER (outcome = 'MISS' AND age >= 60e6) AS expired_misses,
    count(*) FILTER (outcome = 'HIT' AND age IS NULL) AS orphan_hits,
    count(*) FILTER (outcome = 'HIT' AND age < 60e6) AS fresh_hits,
    count(*) FILTER (outcome = 'HIT' AND age >= 60e6) AS stale_hits
FROM (
    SELECT *, us - max(us) FILTER (outcome = 'MISS') OVER (
        PARTITION BY experiment, cache_key ORDER BY us, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS age
    FROM answered WHERE ts IS NOT NULL AND cache_key <> ''
)
GROUP BY 1
