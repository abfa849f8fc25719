SELECT zone_id, confidence_min, round_even(avg_area, 2) AS avg_area, round_even(total_area, 2) AS total_area, n
FROM zone_figures WHERE percent IN (0, 70)
