SELECT zone_id, n AS n_before, coalesce(added, 0) AS n_added, n_before + n_added AS n_after,
    total_area + coalesce(added_area, 0) AS total_area, if(km2 = 0, 0, n_after / nullif(km2, 0)) AS density
FROM zone_figures LEFT JOIN (
    SELECT zone_id, count(*) AS added, sum(area_in_meters) AS added_area
    FROM delivered_members WHERE confidence >= 0.7e0 GROUP BY 1
) USING (zone_id)
WHERE percent = 70
