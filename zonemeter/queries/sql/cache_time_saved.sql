SELECT experiment, count(*) AS n_hits, count(*) FILTER (us - miss.us < 60e6) AS n_paired,
    coalesce(sum(miss.latency - latency) FILTER (us - miss.us < 60e6), 0) AS saved_s
FROM (
    SELECT *, lag(CASE WHEN outcome = 'MISS' THEN {'us': us, 'latency': latency} END IGNORE NULLS)
        OVER (PARTITION BY experiment, cache_key ORDER BY us, line_id) AS miss
    FROM answered WHERE ts IS NOT NULL AND cache_key <> '' AND latency IS NOT NULL
)
WHERE outcome = 'HIT' GROUP BY 1
