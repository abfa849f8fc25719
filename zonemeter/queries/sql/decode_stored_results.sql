WITH judged AS (
    SELECT cache_key,
        CASE
            WHEN response IS NULL THEN 'unreadable'
            WHEN json_type(response, '$.error') <> 'NULL' THEN 'error'
            WHEN (response ->> '$.consulta') = query_type THEN 'ok'
            ELSE 'misfiled'
        END AS status,
        json_transform(CASE WHEN status IN ('ok', 'misfiled') THEN response END, '{
            "consulta": "VARCHAR", "zona": "VARCHAR", "confidence_min": "DOUBLE", "resultado": "BIGINT",
            "n": "BIGINT", "n_edificios": "BIGINT", "avg_area": "DOUBLE", "total_area": "DOUBLE",
            "densidad_por_km2": "DOUBLE", "area_km2": "DOUBLE", "winner": "VARCHAR",
            "zone_a": {"id": "VARCHAR", "densidad": "DOUBLE"}, "zone_b": {"id": "VARCHAR", "densidad": "DOUBLE"},
            "distribucion": [{"bucket": "INTEGER", "min": "DOUBLE", "max": "DOUBLE", "count": "BIGINT"}]
        }') AS r
    FROM stored_responses
)
SELECT cache_key, status, r.consulta, r.zona, r.confidence_min, coalesce(r.resultado, r.n, r.n_edificios) AS n,
    r.avg_area, r.total_area, r.densidad_por_km2, r.area_km2, r.zone_a, r.zone_b, r.winner, r.distribucion
FROM judged
