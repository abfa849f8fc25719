SELECT zone_id, zone_name, n_buildings, km2 AS area_km2 FROM boxes JOIN zone_sizes USING (zone_id)
