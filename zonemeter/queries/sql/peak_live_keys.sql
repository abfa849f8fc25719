WITH writes AS (
    SELECT * FROM answered WHERE outcome = 'MISS' AND ts IS NOT NULL AND cache_key <> ''
),
moments AS (
    SELECT *,
        count(DISTINCT cache_key) OVER (PARTITION BY experiment ORDER BY us RANGE 59999999 PRECEDING) AS live
    FROM writes
)
SELECT experiment, count(DISTINCT cache_key) AS n_keys, max(live) AS peak_keys,
    first(ts ORDER BY live DESC, ts) AS peak_at
FROM moments GROUP BY 1
