SELECT experiment, downloaded_at, count(*) FILTER (outcome = 'HIT') AS hits,
    count(*) FILTER (outcome = 'MISS') AS misses,
    hits / count(*) AS hit_rate,
    coalesce(avg(latency) FILTER (outcome = 'HIT'), 0) AS avg_hit_time,
    coalesce(avg(latency) FILTER (outcome = 'MISS'), 0) AS avg_miss_time
FROM (
    SELECT * FROM parsed_lines WHERE origin = 'download' AND experiment IS NOT NULL
    QUALIFY downloaded_at = max(downloaded_at) OVER (PARTITION BY experiment)
)
WHERE outcome IN ('HIT', 'MISS') GROUP BY 1, 2
