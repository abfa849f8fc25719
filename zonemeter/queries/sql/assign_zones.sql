SELECT building_id, zone_id, count(*) OVER (PARTITION BY building_id) AS n_zones FROM members
