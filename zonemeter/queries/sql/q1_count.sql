SELECT zone_id, confidence_min, n FROM zone_figures WHERE percent IN (0, 70)
