SELECT tile, count(*) AS n_rows,
    n_rows - count(*) FILTER (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS bad_position,
    n_rows - count(*) FILTER (area > 0) AS bad_area,
    n_rows - count(*) FILTER (confidence BETWEEN 0 AND 1) AS bad_confidence,
    n_rows - count(DISTINCT (latitude, longitude, area, confidence)) AS n_repeats,
    n_rows - count(n_zones) AS n_unzoned,
    count(*) FILTER (n_zones > 1) AS n_multi_zoned
FROM points LEFT JOIN (SELECT building_id, count(*) AS n_zones FROM members GROUP BY 1) USING (building_id)
GROUP BY 1
