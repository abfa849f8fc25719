WITH valid AS (SELECT * FROM checked_requests WHERE status = 'ok'),
minutes AS (SELECT zone_a, count(*) AS n FROM valid GROUP BY zone_a, epoch_us(ts) // 60000000)
SELECT *, (as_first + as_second) * n_buildings AS rows_scanned FROM (
    SELECT zone_id,
        (SELECT count(*) FROM valid WHERE zone_a = zone_id) AS as_first,
        (SELECT count(*) FROM valid WHERE zone_b = zone_id AND query_type = 'q4') AS as_second,
        (SELECT coalesce(max(n), 0) FROM minutes WHERE zone_a = zone_id) AS peak_per_minute,
        n_buildings
    FROM zone_sizes
)
