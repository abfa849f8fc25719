SELECT zone_id, density, rank() OVER (ORDER BY density DESC) AS density_rank, rank() OVER (ORDER BY density) - 1 AS wins
FROM zone_figures WHERE percent = 70
