WITH errors AS (
    SELECT file_name, ts, coalesce(us - lag(us) OVER (PARTITION BY file_name ORDER BY us) > 5000000, true) AS opens
    FROM log_events WHERE outcome = 'ERROR' AND ts IS NOT NULL
),
bursts AS (
    SELECT file_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_errors
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_name ORDER BY ts) AS burst FROM errors)
    GROUP BY file_name, burst HAVING n_errors >= 3
)
SELECT *, (
    SELECT count(*) FROM log_events e
    WHERE e.file_name = bursts.file_name AND outcome = 'HIT' AND ts BETWEEN started_at AND ended_at
) AS hits_during
FROM bursts
