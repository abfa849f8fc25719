SELECT count(*) FILTER (policy = 'lru') AS n_lru, count(*) FILTER (policy = 'lfu') AS n_lfu,
    100 * avg(hit_rate) FILTER (policy = 'lru') AS lru_pct, 100 * avg(hit_rate) FILTER (policy = 'lfu') AS lfu_pct,
    lfu_pct - lru_pct AS diff_points
FROM summary
