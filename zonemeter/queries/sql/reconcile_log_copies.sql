WITH versions AS (
    SELECT file_name, downloaded_at, [coalesce(field, '') FOR field IN [ts_text, evento, cache_key, t_res]] AS line
    FROM log_text
),
copies AS (
    SELECT *, lag(downloaded_at) OVER (PARTITION BY file_name ORDER BY downloaded_at) AS replaces
    FROM (SELECT DISTINCT file_name, downloaded_at FROM log_downloads)
),
counts AS (
    SELECT file_name, c.downloaded_at, line,
        count(*) FILTER (v.downloaded_at IS NOT DISTINCT FROM replaces) AS in_predecessor,
        count(*) FILTER (v.downloaded_at = c.downloaded_at) AS in_copy
    FROM copies c JOIN versions v USING (file_name) GROUP BY ALL
)
SELECT file_name, downloaded_at, sum(least(in_predecessor, in_copy))::BIGINT AS n_kept,
    sum(in_predecessor)::BIGINT - n_kept AS n_lost, sum(in_copy)::BIGINT - n_kept AS n_added,
    CASE WHEN sum(in_predecessor) = 0 THEN 'new' WHEN n_lost = 0 AND n_added = 0 THEN 'same'
        WHEN n_lost = 0 THEN 'extended' WHEN n_added = 0 THEN 'shortened' ELSE 'rewritten' END AS verdict
FROM counts GROUP BY file_name, downloaded_at
