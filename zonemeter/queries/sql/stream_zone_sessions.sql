WITH uses AS (
    SELECT zone_a AS zone_id, ts,
        coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY zone_a ORDER BY ts) >= 60e6, true) AS opens
    FROM requests WHERE zone_a IN (SELECT zone_id FROM zones)
)
SELECT zone_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_requests
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY zone_id ORDER BY ts) AS spell FROM uses)
GROUP BY zone_id, spell
