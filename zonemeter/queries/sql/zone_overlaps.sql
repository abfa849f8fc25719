SELECT zone_a, zone_b,
    abs((north - south) * (east - west) * pow(111.32e0, 2) * cos(radians((south + north) / 2))) AS shared_km2,
    coalesce(n, 0) AS shared_buildings
FROM meeting_zones
LEFT JOIN (
    SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS n
    FROM members a JOIN members b USING (building_id) GROUP BY ALL
) USING (zone_a, zone_b)
WHERE zone_a < zone_b
