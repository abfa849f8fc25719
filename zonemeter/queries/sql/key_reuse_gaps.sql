WITH gaps AS (
    SELECT distribution, us - lag(us) OVER (PARTITION BY experiment, cache_key ORDER BY us) AS gap
    FROM runs WHERE ts IS NOT NULL AND cache_key <> ''
),
classes AS (
    SELECT distribution, list_max([s FOR s IN [0, 1, 5, 15, 30, 60, 120, 300, 3600] IF s * 1e6 <= gap]) AS gap_from_s
    FROM gaps WHERE gap IS NOT NULL
)
SELECT distribution, gap_from_s, count(*) AS n_gaps,
    sum(n_gaps) OVER (PARTITION BY distribution ORDER BY gap_from_s) / sum(n_gaps) OVER (PARTITION BY distribution)
        AS cumulative_share
FROM classes GROUP BY 1, 2
