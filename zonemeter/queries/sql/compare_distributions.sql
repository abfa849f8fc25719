SELECT count(*) FILTER (distribution = 'zipf') AS n_zipf, count(*) FILTER (distribution = 'uniform') AS n_uniform,
    100 * avg(hit_rate) FILTER (distribution = 'zipf') AS zipf_pct,
    100 * avg(hit_rate) FILTER (distribution = 'uniform') AS uniform_pct,
    zipf_pct - uniform_pct AS diff_points
FROM summary
