WITH RECURSIVE reach AS (
    SELECT zone_id, zone_id AS origin FROM zones
    UNION
    SELECT zone_b, origin FROM reach JOIN meeting_zones ON zone_a = zone_id WHERE origin < zone_b
),
labelled AS (SELECT zone_id, min(origin) AS group_id FROM reach GROUP BY 1)
SELECT zone_id, group_id, n_zones, n_buildings
FROM labelled JOIN (
    SELECT group_id, count(DISTINCT zone_id) AS n_zones, count(DISTINCT building_id) AS n_buildings
    FROM labelled LEFT JOIN members USING (zone_id) GROUP BY 1
) USING (group_id)
