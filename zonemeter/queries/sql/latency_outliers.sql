SELECT line_id, experiment, outcome, latency, side FROM fenced_samples WHERE side IS NOT NULL
