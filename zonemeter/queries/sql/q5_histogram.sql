SELECT zone_id, bucket::INT AS bucket, round(bucket * 0.2e0, 2) AS bucket_min,
    round((bucket + 1) * 0.2e0, 2) AS bucket_max,
    count(*) FILTER (confidence BETWEEN bucket * 0.2e0 AND 1 AND (bucket = 4 OR confidence < (bucket + 1) * 0.2e0)) AS n
FROM (SELECT *, unnest(range(5)) AS bucket FROM members)
GROUP BY zone_id, bucket
