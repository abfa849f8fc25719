-- Definitions that the plain statements share. They favour being obviously right over being fast.
WITH RECURSIVE
boxes AS (
    SELECT *,
        abs((lat_max - lat_min) * (lon_max - lon_min) * pow(111.32e0, 2) * cos(radians((lat_min + lat_max) / 2))) AS km2
    FROM zones
),
points AS (
    SELECT building_id, tile,
        if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
        if(isnan(area_in_meters), NULL, area_in_meters) AS area, if(isnan(confidence), NULL, confidence) AS confidence
    FROM buildings
),
placed AS (SELECT * FROM points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
members AS (
    SELECT zone_id, points.*
    FROM points JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
),
zone_sizes AS (SELECT zone_id, count(building_id) AS n_buildings
    FROM zones LEFT JOIN members USING (zone_id) GROUP BY 1),
zone_figures AS NOT MATERIALIZED (
    SELECT z.zone_id, percent, percent / 100e0 AS confidence_min, km2, count(building_id) AS n,
        coalesce(sum(area), 0) AS total_area,
        CASE WHEN count(building_id) = 0 THEN 0 ELSE avg(area) END AS avg_area,
        CASE WHEN km2 = 0 THEN 0 ELSE count(building_id) / km2 END AS density
    FROM (SELECT *, unnest(range(100)) AS percent FROM boxes) z
    LEFT JOIN members m ON m.zone_id = z.zone_id AND confidence >= percent / 100e0
    GROUP BY z.zone_id, percent, km2
),
meeting_zones AS (
    SELECT * FROM (
        SELECT a.zone_id AS zone_a, b.zone_id AS zone_b,
            greatest(a.lat_min, b.lat_min) AS south, least(a.lat_max, b.lat_max) AS north,
            greatest(a.lon_min, b.lon_min) AS west, least(a.lon_max, b.lon_max) AS east
        FROM zones a JOIN zones b ON a.lon_min <= b.lon_max AND b.lon_min <= a.lon_max
    ) WHERE south <= north AND west <= east
),

delivery_fields AS (
    SELECT line_id, file_name, line_text,
        [replace(field, '"', '')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?)*[^,]*)', 1)] AS fields
    FROM building_lines
),
delivered AS (
    SELECT line_id, file_name,
        numbers[list_position(header, 'latitude')] AS latitude,
        numbers[list_position(header, 'longitude')] AS longitude,
        numbers[list_position(header, 'area_in_meters')] AS area_in_meters,
        numbers[list_position(header, 'confidence')] AS confidence
    FROM (
        SELECT *,
            [try_cast(regexp_extract(field, '^[\s\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\pZ]*$',
                1) AS DOUBLE)
                FOR field IN fields] AS numbers
        FROM delivery_fields
    )
    JOIN (SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header
        FROM delivery_fields GROUP BY 1)
        USING (file_name)
    WHERE line_id > header_id AND NOT regexp_full_match(line_text, '[\s\pZ]*')
        AND list_has_all(header, ['latitude', 'longitude', 'area_in_meters', 'confidence'])
),
delivered_members AS (
    SELECT zone_id, delivered.*
    FROM delivered JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
),

requests AS (
    SELECT *,
        CASE
            WHEN query_type = 'q1' THEN 'count:' || zone_a || ':conf=' || confidence_min
            WHEN query_type = 'q2' THEN 'area:' || zone_a || ':conf=' || confidence_min
            WHEN query_type = 'q3' THEN 'density:' || zone_a || ':conf=' || confidence_min
            WHEN query_type = 'q4' AND zone_b IS NOT NULL
                THEN 'compare:density:' || zone_a || ':' || zone_b || ':conf=' || confidence_min
            WHEN query_type = 'q5' THEN 'confidence_dist:' || zone_a || ':bins=' || bins
            ELSE query_type || ':' || zone_a || ':conf=' || confidence_min
        END AS cache_key
    FROM (
        SELECT DISTINCT * REPLACE (coalesce(confidence_min, 0) AS confidence_min, coalesce(bins, 5) AS bins)
        FROM zone_requests
    )
),
checked_requests AS (
    SELECT *,
        CASE
            WHEN zone_a NOT IN (SELECT zone_id FROM zones) THEN 'bad_zone'
            WHEN query_type NOT IN ('q1', 'q2', 'q3', 'q4', 'q5') THEN 'bad_query'
            WHEN query_type = 'q4' AND zone_b IS NULL THEN 'missing_zone_b'
            WHEN query_type = 'q4' AND zone_b NOT IN (SELECT zone_id FROM zones) THEN 'bad_zone'
            WHEN query_type = 'q5' AND bins < 1 THEN 'bad_bins'
            ELSE 'ok'
        END AS status
    FROM requests
),
questions AS (
    SELECT DISTINCT ON (cache_key) cache_key, query_type, zone_a, zone_b, confidence_min, bins
    FROM checked_requests WHERE status = 'ok'
),
asked_figures AS (
    SELECT a.zone_id, confidence_min, count(building_id) AS n, sum(area) AS total_area, avg(area) AS avg_area,
        CASE WHEN km2 = 0 THEN 0 ELSE count(building_id) / km2 END AS density
    FROM (SELECT DISTINCT unnest([zone_a, zone_b]) AS zone_id, confidence_min FROM questions) a
    JOIN boxes USING (zone_id)
    LEFT JOIN members m ON m.zone_id = a.zone_id AND confidence >= confidence_min
    GROUP BY a.zone_id, confidence_min, km2
),
asked_histograms AS (
    SELECT cache_key, list(n ORDER BY bucket) AS counts FROM (
        SELECT cache_key, bucket, count(confidence) AS n
        FROM (SELECT *, unnest(range(bins)) AS bucket FROM questions WHERE query_type = 'q5')
        LEFT JOIN members ON zone_id = zone_a AND confidence BETWEEN bucket * (1e0 / bins) AND 1
            AND confidence < CASE WHEN bucket = bins - 1 THEN 2 ELSE (bucket + 1) * (1e0 / bins) END
        GROUP BY ALL
    ) GROUP BY 1
),
answers AS (
    SELECT q.*,
        CASE WHEN query_type = 'q5' THEN list_sum(counts)::BIGINT ELSE a.n END AS n,
        CASE WHEN query_type = 'q2' THEN round_even(coalesce(a.total_area, 0), 2) END AS total_area,
        CASE WHEN query_type = 'q2' THEN round_even(if(a.n = 0, 0, a.avg_area), 2) END AS avg_area,
        CASE WHEN query_type IN ('q3', 'q4') THEN round_even(a.density, 2) END AS density_a,
        CASE WHEN query_type = 'q4' THEN round_even(b.density, 2) END AS density_b,
        CASE WHEN query_type = 'q4' THEN if(a.density > b.density, zone_a, zone_b) END AS winner,
        CASE WHEN query_type = 'q5' THEN if(n_buildings = 0, [], counts) END AS bucket_counts
    FROM questions q
    JOIN zone_sizes s ON s.zone_id = zone_a
    JOIN asked_figures a ON a.zone_id = zone_a AND a.confidence_min = q.confidence_min
    LEFT JOIN asked_figures b ON b.zone_id = zone_b AND b.confidence_min = q.confidence_min
    LEFT JOIN asked_histograms USING (cache_key)
),
answered_requests AS (
    SELECT request_id, status = 'ok' AS is_valid, CASE WHEN a.query_type IN ('q1', 'q2', 'q3') THEN n END AS n,
        total_area, avg_area, density_a, density_b, winner, bucket_counts
    FROM checked_requests r LEFT JOIN answers a ON a.cache_key = r.cache_key AND status = 'ok'
),
kept_times AS (
    SELECT cache_key, min(ts) AS ts FROM requests GROUP BY 1
    UNION ALL
    SELECT cache_key, min(r.ts) FROM kept_times k JOIN requests r USING (cache_key)
    WHERE epoch_us(r.ts) >= epoch_us(k.ts) + 60000000 GROUP BY 1
),
kept_requests AS (
    SELECT min(request_id) AS request_id, cache_key, ts FROM kept_times JOIN requests USING (cache_key, ts) GROUP BY ALL
),

key_forms (query_type, form) AS (
    VALUES
        ('q1', '^count:([^:]+)():conf=(-?[0-9]+\.[0-9]+)$'),
        ('q2', '^area:([^:]+)():conf=(-?[0-9]+\.[0-9]+)$'),
        ('q3', '^density:([^:]+)():conf=(-?[0-9]+\.[0-9]+)$'),
        ('q4', '^compare:density:([^:]+):([^:]+):conf=(-?[0-9]+\.[0-9]+)$'),
        ('q5', '^confidence_dist:([^:]+)():bins=-?[0-9]+()$')
),
well_formed_keys AS (
    SELECT cache_key, query_type, regexp_extract(cache_key, form, 1) AS zone_a,
        regexp_extract(cache_key, form, 2) AS zone_b,
        try_cast(regexp_extract(cache_key, form, 3) AS DOUBLE) AS threshold
    FROM (SELECT cache_key FROM stored_results UNION SELECT cache_key FROM event_log)
    JOIN key_forms ON '^' || split_part(cache_key, ':', 1) = split_part(form, ':', 1)
        AND regexp_matches(cache_key, form)
),
stored_responses AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS response
    FROM stored_results LEFT JOIN well_formed_keys USING (cache_key)
),

log_text AS NOT MATERIALIZED (
    SELECT *, 'folder' AS origin FROM event_log UNION ALL BY NAME SELECT *, 'download' AS origin FROM log_downloads
),
parsed_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(file_name, '.*_.*_.*\.csv') AND NOT contains(file_name, 'registro_metricas')
            THEN file_name[:-5] END AS experiment,
        upper(regexp_replace(evento, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS outcome,
        try_cast(regexp_extract(t_res, '^[\s\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)
            AS latency,
        try_cast(regexp_extract(ts_text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP) AS ts
    FROM log_text
),
log_events AS (SELECT *, epoch_us(ts) AS us FROM parsed_lines WHERE origin = 'folder'),
runs AS (
    SELECT *, split_part(experiment, '_', 1) AS distribution, split_part(experiment, '_', 2) AS policy,
        split_part(experiment, '_', 3) AS memory
    FROM log_events WHERE experiment IS NOT NULL
),
answered AS (SELECT * FROM runs WHERE outcome IN ('HIT', 'MISS')),
summary AS (
    SELECT experiment, distribution, policy, memory,
        count(*) FILTER (outcome = 'HIT') AS hits, count(*) FILTER (outcome = 'MISS') AS misses, count(*) AS total,
        hits / total AS hit_rate,
        coalesce(avg(latency) FILTER (outcome = 'HIT'), 0) AS avg_hit_time,
        coalesce(avg(latency) FILTER (outcome = 'MISS'), 0) AS avg_miss_time,
        coalesce(quantile_cont(latency, 0.95) FILTER (outcome = 'HIT'), 0) AS p95_hit,
        coalesce(quantile_cont(latency, 0.95) FILTER (outcome = 'MISS'), 0) AS p95_miss
    FROM answered GROUP BY 1, 2, 3, 4
),
fenced_samples AS (
    SELECT *,
        CASE WHEN latency < p25 - 1.5 * (p75 - p25) - 1e-9 THEN 'low'
            WHEN latency > p75 + 1.5 * (p75 - p25) + 1e-9 THEN 'high' END AS side
    FROM (
        SELECT *, quantile_cont(latency, 0.25) OVER kind AS p25, quantile_cont(latency, 0.75) OVER kind AS p75
        FROM (
            SELECT line_id, experiment, outcome, if(latency = 0, 1e-6, latency) AS latency
            FROM answered WHERE latency IS NOT NULL
        ) WINDOW kind AS (PARTITION BY experiment, outcome)
    )
),

checked_messages AS (
    SELECT *,
        CASE
            WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(message, '$.evento') IS DISTINCT FROM 'VARCHAR' THEN 'bad_evento'
            WHEN json_type(message, '$.datos') IS DISTINCT FROM 'OBJECT' THEN 'bad_datos'
            ELSE 'ok'
        END AS status
    FROM (SELECT *, try_cast(body AS JSON) AS message FROM metric_messages)
),
accepted AS (
    SELECT message_id, received_at, epoch_us(received_at) AS us, message ->> '$.evento' AS evento,
        upper(regexp_replace(evento, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS outcome,
        if(json_type(message, '$.datos.key') = 'VARCHAR', message ->> '$.datos.key', '') AS cache_key,
        try_cast(regexp_extract(
            message ->> '$.datos.t_res', '^[\s\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\pZ]*$', 1
        ) AS DOUBLE) AS t_res
    FROM checked_messages WHERE status = 'ok'
)
