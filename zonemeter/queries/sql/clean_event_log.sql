SELECT line_id, file_name, ts, outcome, cache_key, latency, if(latency = 0, 1e-6, latency) AS latency_floored
FROM log_events
