SELECT cache_key, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts,
    row_number() OVER popular AS key_rank,
    sum(count(*)) OVER popular / sum(count(*)) OVER () AS cumulative_share
FROM requests GROUP BY 1 WINDOW popular AS (ORDER BY count(*) DESC, cache_key)
