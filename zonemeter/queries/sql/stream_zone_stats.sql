SELECT zone_id, n, total_area, avg_area, density FROM zone_figures WHERE percent = 70 AND n > 0
