SELECT zone_id, count(*) AS n, quantile_cont(area, 0.25) AS p25, quantile_cont(area, 0.5) AS p50,
    quantile_cont(area, 0.75) AS p75, quantile_cont(area, 0.95) AS p95,
    list(building_id ORDER BY area DESC, building_id)[:5] AS largest_ids
FROM members WHERE confidence >= 0.7e0 AND area IS NOT NULL GROUP BY 1
