SELECT distribution, policy, memory, experiment,
    1000 * coalesce(avg_hit_time, 0) AS hit_ms, 1000 * coalesce(avg_miss_time, 0) AS miss_ms
FROM (
    SELECT *, unnest(['10mb', '25mb', '50mb', '200mb', '500mb']) AS memory
    FROM (SELECT *, unnest(['lru', 'lfu']) AS policy FROM (SELECT unnest(['zipf', 'uniform']) AS distribution))
) LEFT JOIN summary USING (distribution, policy, memory)
QUALIFY row_number() OVER (PARTITION BY distribution, policy, memory ORDER BY experiment || '.csv') = 1
