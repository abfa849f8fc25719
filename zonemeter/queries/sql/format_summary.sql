SELECT experiment, total::VARCHAR AS total_text,
    printf('%.1f%%', round_even(round(hit_rate * 1e3, 7), 0) / 10) AS hit_rate_text,
    printf('%.2f ms', round_even(round(avg_hit_time * 1e5, 7), 0) / 100) AS avg_hit_text,
    printf('%.2f ms', round_even(round(avg_miss_time * 1e5, 7), 0) / 100) AS avg_miss_text,
    printf('%.2f ms', round_even(round(p95_hit * 1e5, 7), 0) / 100) AS p95_hit_text
FROM summary
