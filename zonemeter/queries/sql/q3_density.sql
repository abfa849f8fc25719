SELECT zone_id, confidence_min, n, round_even(km2, 2) AS area_km2, round_even(density, 2) AS density
FROM zone_figures WHERE percent IN (0, 70)
