SELECT cache_key, count(DISTINCT line_id) AS n_new
FROM (SELECT *, unnest([zone_a, zone_b]) AS zone_id FROM stored_responses) JOIN delivered_members USING (zone_id)
WHERE if(query_type = 'q5', confidence BETWEEN 0 AND 1, confidence >= threshold)
GROUP BY 1
