SELECT * FROM (
    SELECT a.building_id, b.building_id AS better_id, 111320 * sqrt(
        pow(a.latitude - b.latitude, 2)
        + pow((a.longitude - b.longitude) * cos(radians((a.latitude + b.latitude) / 2)), 2)
    ) AS distance_m, count(*) OVER (PARTITION BY a.building_id) - 1 AS n_near
    FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.00002 AND a.latitude + 0.00002
    WHERE distance_m <= 2
    QUALIFY row_number() OVER (PARTITION BY a.building_id ORDER BY b.confidence DESC NULLS LAST, b.building_id) = 1
) WHERE better_id <> building_id
