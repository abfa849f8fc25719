SELECT cache_key, CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN field::BIGINT END AS stored_n,
    (SELECT count(*) FROM members WHERE zone_id = zone_a AND confidence >= threshold) AS current_n,
    CASE WHEN stored_n IS NULL THEN 'unreadable'
        WHEN stored_n = (SELECT count(*) FROM members WHERE zone_id = zone_a AND confidence >= threshold) THEN 'current'
        ELSE 'outdated' END AS verdict
FROM (
    SELECT *,
        json_extract(response, CASE query_type WHEN 'q1' THEN '$.resultado' WHEN 'q2' THEN '$.n'
            ELSE '$.n_edificios' END)
            AS field
    FROM stored_responses WHERE query_type IN ('q1', 'q2', 'q3') AND zone_a IN (SELECT zone_id FROM zones)
)
