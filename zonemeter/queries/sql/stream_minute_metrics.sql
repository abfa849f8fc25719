SELECT date_trunc('minute', make_timestamp(us)) AS minute_start, count(*) AS n_messages,
    count(*) FILTER (outcome = 'HIT') AS hits, count(*) FILTER (outcome = 'MISS') AS misses,
    count(*) FILTER (outcome = 'ERROR') AS errors, coalesce(hits / nullif(hits + misses, 0), 0) AS hit_rate,
    coalesce(avg(t_res) FILTER (outcome = 'HIT'), 0) AS avg_hit_time,
    coalesce(avg(t_res) FILTER (outcome = 'MISS'), 0) AS avg_miss_time
FROM accepted GROUP BY 1
