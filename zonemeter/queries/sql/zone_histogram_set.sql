WITH buckets AS (
    SELECT bins, unnest(range(bins)) AS bucket FROM (SELECT unnest([2, 3, 5, 7, 10, 12, 15, 20, 25, 30]) AS bins)
),
counts AS (
    SELECT z.zone_id, n_buildings, bins, bucket, count(confidence) AS n
    FROM (SELECT *, unnest((SELECT list(buckets) FROM buckets), recursive := true) FROM zone_sizes) z
    LEFT JOIN members m ON m.zone_id = z.zone_id AND confidence BETWEEN bucket * (1e0 / bins) AND 1
        AND confidence < CASE WHEN bucket = bins - 1 THEN 2 ELSE (bucket + 1) * (1e0 / bins) END
    GROUP BY ALL
)
SELECT zone_id, bins, if(n_buildings = 0, [], list(n ORDER BY bucket)) AS bucket_counts,
    (n_buildings - sum(n))::BIGINT AS n_uncounted
FROM counts GROUP BY zone_id, n_buildings, bins
