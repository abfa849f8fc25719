SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS period_start, count(*) AS n_requests,
    quantile_cont(delay, 0.5) AS p50_delay_s, quantile_cont(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM (SELECT ts, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay FROM requests)
GROUP BY 1
