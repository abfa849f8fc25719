SELECT line_id, experiment, count(*) OVER recent AS n_window, avg((outcome = 'HIT')::INT) OVER recent AS hit_rate
FROM answered WHERE ts IS NOT NULL WINDOW recent AS (PARTITION BY experiment ORDER BY us RANGE 59999999 PRECEDING)
