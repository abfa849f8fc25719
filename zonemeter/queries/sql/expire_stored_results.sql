SELECT coalesce(query_type, 'other') AS query_type, count(*) FILTER (live) AS n_live,
    count(*) FILTER (NOT live) AS n_expired,
    sum(if(live, size, 0))::BIGINT AS live_bytes, sum(if(live, 0, size))::BIGINT AS expired_bytes
FROM (
    SELECT *, computed_at > TIMESTAMPTZ '2025-03-02 23:59:00+00' AS live, strlen(cache_key) + strlen(payload) AS size
    FROM stored_responses
)
GROUP BY 1
