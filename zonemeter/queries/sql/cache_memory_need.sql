WITH sizes AS (
    SELECT query_type AS sized_type, ceil(avg(strlen(cache_key) + strlen(payload))) AS typical
    FROM stored_responses GROUP BY 1
),
writes AS (
    SELECT experiment, lower(memory) AS memory, us, cache_key, typical IS NULL AS is_guessed,
        coalesce(
            typical, strlen(cache_key) + (SELECT coalesce(ceil(avg(strlen(payload))), 0) FROM stored_results)
        ) AS size,
        least(us + 60000000, lead(us) OVER (PARTITION BY experiment, cache_key ORDER BY us)) AS replaced_or_expired
    FROM answered LEFT JOIN well_formed_keys USING (cache_key)
    LEFT JOIN sizes ON query_type IS NOT DISTINCT FROM sized_type
    WHERE outcome = 'MISS' AND ts IS NOT NULL AND cache_key <> ''
),
loads AS (
    SELECT *, sum(change) OVER (PARTITION BY experiment ORDER BY moment) AS live_bytes
    FROM (SELECT *, unnest([us, replaced_or_expired]) AS moment, unnest([size, -size]) AS change FROM writes)
)
SELECT experiment, max(live_bytes)::BIGINT AS peak_bytes,
    try_cast(memory[:-3] AS BIGINT) << (10 * list_position(['kb', 'mb', 'gb'], memory[-2:])) AS limit_bytes,
    peak_bytes / nullif(limit_bytes, 0) AS share_of_limit,
    count(DISTINCT cache_key) FILTER (is_guessed) AS n_guessed_keys
FROM loads
GROUP BY experiment, memory
