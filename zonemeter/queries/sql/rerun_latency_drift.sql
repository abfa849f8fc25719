WITH samples AS (
    SELECT experiment, outcome, [distribution, policy, memory] AS factors, latency FROM answered WHERE latency NOT NULL
),
steps AS (
    SELECT r.experiment, outcome, latency,
        count(*) FILTER (s.experiment = r.experiment) AS own, count(*) FILTER (s.experiment <> r.experiment) AS peers
    FROM (SELECT DISTINCT experiment, outcome, factors FROM samples) r JOIN samples s USING (outcome, factors)
    GROUP BY ALL
),
gaps AS (
    SELECT experiment, outcome, sum(own) OVER run::BIGINT AS n, sum(peers) OVER run::BIGINT AS n_others,
        sum(peers) OVER up_to / nullif(n_others, 0) - sum(own) OVER up_to / n AS gap
    FROM steps
    WINDOW run AS (PARTITION BY experiment, outcome), up_to AS (PARTITION BY experiment, outcome ORDER BY latency)
)
SELECT experiment, outcome, n, n_others, max(gap) AS slower_by, max(0 - gap) AS faster_by FROM gaps GROUP BY ALL
