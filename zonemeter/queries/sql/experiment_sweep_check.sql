WITH planned AS (
    SELECT *, concat_ws('_', traffic, regexp_replace(eviction_policy, '^allkeys-', ''), memory_limit) AS experiment
    FROM experiment_plan
),
found AS (
    SELECT *, (SELECT count(*) FROM event_log WHERE file_name = experiment || '.csv') AS n_rows, (
        SELECT count(DISTINCT file_name) FROM event_log
        WHERE starts_with(file_name, experiment || '_') AND ends_with(file_name, '.csv')
    ) AS n_reruns
    FROM planned
)
SELECT plan_id, experiment, n_rows > 0 AS present, n_rows, n_rows / nullif(planned_requests, 0) AS completion, n_reruns
FROM found
