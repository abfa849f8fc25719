WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.building_id AS a, b.building_id AS b
    FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.00023 AND a.latitude + 0.00023
    WHERE a.confidence >= 0.7e0 AND b.confidence >= 0.7e0 AND 111320 * sqrt(
        pow(a.latitude - b.latitude, 2)
        + pow((a.longitude - b.longitude) * cos(radians((a.latitude + b.latitude) / 2)), 2)
    ) <= 25
),
reach AS (
    SELECT a AS building_id, a AS origin FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reach JOIN links ON a = building_id WHERE origin < b
)
SELECT building_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY 1
