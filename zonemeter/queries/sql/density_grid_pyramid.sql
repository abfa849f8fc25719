SELECT zoom, cell_y, cell_x, count(*) AS n, coalesce(sum(area), 0) AS total_area,
    n / abs(pow(111.32 / pow(2, zoom), 2) * cos(radians((cell_y + 0.5) / pow(2, zoom)))) AS density
FROM (
    SELECT *, floor(latitude * pow(2, zoom))::BIGINT AS cell_y, floor(longitude * pow(2, zoom))::BIGINT AS cell_x
    FROM (SELECT *, unnest([4, 6, 8, 10]) AS zoom FROM placed WHERE confidence >= 0.7e0)
)
GROUP BY 1, 2, 3
