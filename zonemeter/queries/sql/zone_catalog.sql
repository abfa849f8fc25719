SELECT zone_id, zone_name, abs(lat_max - lat_min) * 111.32 AS height_km,
    abs((lon_max - lon_min) * 111.32 * cos(radians((lat_min + lat_max) / 2))) AS width_km,
    height_km * width_km AS area_km2,
    CASE WHEN lat_min > lat_max OR lon_min > lon_max THEN 'inverted'
        WHEN lat_min = lat_max OR lon_min = lon_max THEN 'flat' ELSE 'ok' END AS shape,
    nullif(min(zone_id) OVER (PARTITION BY lat_min, lat_max, lon_min, lon_max), zone_id) AS same_box_as
FROM zones
