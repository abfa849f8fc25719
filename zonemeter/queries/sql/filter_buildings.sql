SELECT building_id, latitude, longitude, area AS area_in_meters, confidence
FROM members WHERE zone_id = 'Z1' AND confidence >= 0.7e0
