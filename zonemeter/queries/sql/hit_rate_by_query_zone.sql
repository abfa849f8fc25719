SELECT distribution, coalesce(query_type, 'other') AS query_type, coalesce(zone_a, '') AS zone_id, zone_name,
    count(*) FILTER (outcome = 'HIT') AS hits, count(*) FILTER (outcome = 'MISS') AS misses,
    hits / count(*) AS hit_rate,
    coalesce(avg(latency) FILTER (outcome = 'MISS'), 0) AS avg_miss_time
FROM answered LEFT JOIN well_formed_keys USING (cache_key) LEFT JOIN zones ON zones.zone_id = zone_a
GROUP BY 1, 2, 3, 4
