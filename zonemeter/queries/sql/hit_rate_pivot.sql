SELECT distribution, memory, memory_rank,
    100 * coalesce(arg_min(hit_rate, experiment || '.csv') FILTER (policy = 'lru'), 0) AS lru_pct,
    100 * coalesce(arg_min(hit_rate, experiment || '.csv') FILTER (policy = 'lfu'), 0) AS lfu_pct
FROM (
    SELECT *, unnest(['10mb', '25mb', '50mb', '200mb', '500mb']) AS memory, unnest([1, 2, 3, 4, 5]) AS memory_rank
    FROM (SELECT unnest(['zipf', 'uniform']) AS distribution)
) LEFT JOIN summary USING (distribution, memory)
GROUP BY 1, 2, 3
