WITH asked AS (
    SELECT experiment, cache_key, us, row_number() OVER (PARTITION BY experiment ORDER BY us, line_id) AS place
    FROM runs WHERE us IS NOT NULL AND cache_key <> ''
),
reuses AS (
    SELECT experiment, place, lag(place) OVER same_key AS previous FROM asked
    WINDOW same_key AS (PARTITION BY experiment, cache_key ORDER BY place)
    QUALIFY us - lag(us) OVER same_key < 60000000
),
distances AS (
    SELECT r.experiment, count(DISTINCT a.cache_key) AS distance
    FROM reuses r LEFT JOIN asked a ON a.experiment = r.experiment AND a.place > previous AND a.place < r.place
    GROUP BY r.experiment, r.place
),
capacities AS (
    SELECT experiment, count(*) AS n_requests, unnest([1::BIGINT << doublings FOR doublings IN range(40)]) AS capacity
    FROM asked GROUP BY experiment
)
SELECT experiment, capacity, n_requests, count(*) FILTER (distance < capacity) AS n_within,
    n_within / n_requests AS share
FROM capacities LEFT JOIN distances USING (experiment)
GROUP BY experiment, capacity, n_requests HAVING capacity = 1 OR max(distance) >= capacity / 2
