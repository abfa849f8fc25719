-- Each edge is cut where it crosses the four lines of the box. Its cuts are then moved to their nearest points in the
-- box, and the shoelace formula is applied to those.
WITH outline_texts AS (
    SELECT line_id, fields[list_position(header, 'geometry')] AS geometry,
        try_cast(regexp_extract(fields[list_position(header, 'confidence')],
            '^[\s\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE) AS confidence
    FROM delivery_fields
    JOIN (SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header
        FROM delivery_fields GROUP BY 1) USING (file_name)
    WHERE line_id > header_id
),
rings AS (
    SELECT line_id, string_split(geometry[10:-3], ', ') AS corners,
        [try_cast(split_part(corner, ' ', 1) AS DOUBLE) FOR corner IN corners] AS xs,
        [try_cast(split_part(corner, ' ', 2) AS DOUBLE) FOR corner IN corners] AS ys
    FROM outline_texts
    WHERE confidence >= 0 AND isfinite(confidence) AND regexp_full_match(
        geometry, replace('POLYGON\(\(# #(, # #){3,}\)\)', '#', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
),
edges AS (
    SELECT zone_id, line_id,
        pow(111320e0, 2) * cos(radians((lat_min + lat_max) / 2)) AS m2_per_degree,
        lon_min - xs[1] AS west, lon_max - xs[1] AS east, lat_min - ys[1] AS south, lat_max - ys[1] AS north,
        unnest([x - xs[1] FOR x IN xs[:-2]]) AS x0, unnest([x - xs[1] FOR x IN xs[2:]]) AS x1,
        unnest([y - ys[1] FOR y IN ys[:-2]]) AS y0, unnest([y - ys[1] FOR y IN ys[2:]]) AS y1
    FROM rings JOIN zones ON list_min(xs) <= lon_max AND list_max(xs) >= lon_min
        AND list_min(ys) <= lat_max AND list_max(ys) >= lat_min
    WHERE xs[1] = xs[-1] AND ys[1] = ys[-1] AND lat_min < lat_max AND lon_min < lon_max
        AND list_min(xs) >= -180 AND list_max(xs) <= 180 AND list_min(ys) >= -90 AND list_max(ys) <= 90
),
paths AS (
    SELECT *,
        list_sort([t FOR t IN [0, 1, (west - x0) / (x1 - x0), (east - x0) / (x1 - x0),
            (south - y0) / (y1 - y0), (north - y0) / (y1 - y0)] IF t BETWEEN 0 AND 1]) AS cuts,
        [greatest(least(x0 + t * (x1 - x0), east), west) FOR t IN cuts] AS px,
        [greatest(least(y0 + t * (y1 - y0), north), south) FOR t IN cuts] AS py
    FROM edges
),
pieces AS (
    SELECT zone_id, m2_per_degree * abs(sum(
        list_sum([px[i] * py[i + 1] - px[i + 1] * py[i] FOR i IN range(1, len(cuts))]))) / 2 AS m2
    FROM paths GROUP BY zone_id, line_id, m2_per_degree HAVING m2 >= 0.001
)
SELECT zone_id, count(m2) AS n_outlines, coalesce(sum(m2), 0) AS built_m2, coalesce(sum(m2) / km2 / 1e4, 0) AS cover_pct
FROM boxes LEFT JOIN pieces USING (zone_id) GROUP BY zone_id, km2
