SELECT make_timestamp((us // 20000000 - back) * 20000000) AS window_start, count(*) AS n_messages,
    count(*) FILTER (outcome = 'ERROR') AS n_errors, n_errors / n_messages AS error_share
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM accepted)
GROUP BY 1 HAVING n_errors >= 3 AND 5 * n_errors >= n_messages
