SELECT experiment, count(*) AS n_requests, count(*) FILTER (outcome IN ('HIT', 'MISS')) AS successes,
    n_requests - successes AS failures, (max(us) - min(us)) / 1e6 AS elapsed_s,
    successes / nullif(elapsed_s, 0) AS throughput, 100 * successes / n_requests AS success_pct
FROM runs GROUP BY 1
