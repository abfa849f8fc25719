SELECT zone_id, percent::INT AS threshold_pct, n, total_area, avg_area, density FROM zone_figures
