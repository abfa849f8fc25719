WITH RECURSIVE descent AS (
    SELECT zone_id, 'r' AS piece, latitude, longitude, lat_min, lat_max, lon_min, lon_max
    FROM members JOIN zones USING (zone_id)
    UNION ALL
    SELECT zone_id, piece || (2 * north::INT + east::INT), latitude, longitude,
        if(north, lat_mid, lat_min), if(north, lat_max, lat_mid), if(east, lon_mid, lon_min), if(east, lon_max, lon_mid)
    FROM (
        SELECT *, (lat_min + lat_max) / 2 AS lat_mid, (lon_min + lon_max) / 2 AS lon_mid,
            latitude >= lat_mid AS north, longitude >= lon_mid AS east
        FROM descent WHERE length(piece) <= 12 QUALIFY count(*) OVER (PARTITION BY zone_id, piece) > 100
    )
)
SELECT zone_id, piece, (length(piece) - 1)::INT AS depth, count(*) AS n
FROM descent GROUP BY 1, 2 HAVING n <= 100 OR depth = 12
