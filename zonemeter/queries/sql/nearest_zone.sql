WITH outside AS (SELECT * FROM placed ANTI JOIN members USING (building_id)),
nearest AS (
    SELECT building_id, zone_id, 111.32 * sqrt(
        pow(greatest(lat_min - latitude, latitude - lat_max, 0), 2)
        + pow(greatest(lon_min - longitude, longitude - lon_max, 0) * cos(radians(latitude)), 2)
    ) AS distance_km
    FROM outside JOIN zones ON latitude BETWEEN lat_min - 0.05 AND lat_max + 0.05
    WHERE lat_min <= lat_max AND lon_min <= lon_max AND distance_km <= 5
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY distance_km, zone_id) = 1
)
SELECT building_id, zone_id, distance_km FROM outside LEFT JOIN nearest USING (building_id)
