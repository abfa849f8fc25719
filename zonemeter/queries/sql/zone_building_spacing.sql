WITH used AS (SELECT * FROM placed WHERE confidence >= 0),
spacings AS (
    SELECT a.building_id, 111320 * sqrt(min(pow(a.latitude - b.latitude, 2)
        + pow((a.longitude - b.longitude) * cos(radians((a.latitude + b.latitude) / 2)), 2))) AS metres
    FROM used a LEFT JOIN used b ON a.building_id <> b.building_id GROUP BY 1
)
SELECT zone_id, count(*) AS n, avg(metres) AS mean_m, median(metres) AS median_m, max(metres) AS max_m
FROM members JOIN spacings USING (building_id) GROUP BY 1
