SELECT line_id, ts, replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text,
    (us - min(us) OVER in_order) / 1e6 AS elapsed_s, (us - lag(us) OVER in_order) / 1e3 AS gap_ms
FROM log_events WHERE ts IS NOT NULL WINDOW in_order AS (PARTITION BY file_name ORDER BY us, line_id)
