SELECT experiment, outcome, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY experiment) AS share_pct,
    p25, quantile_cont(latency, 0.5) AS p50, p75,
    least(min(latency) FILTER (side IS NULL), p25) AS whisker_low,
    greatest(max(latency) FILTER (side IS NULL), p75) AS whisker_high, count(side) AS n_outliers
FROM fenced_samples GROUP BY experiment, outcome, p25, p75
