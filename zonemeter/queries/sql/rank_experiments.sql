SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY if(ranking = 'best', -hit_rate, hit_rate),
        experiment || '.csv')::INT
        AS place,
    experiment, hit_rate, avg_hit_time
FROM (SELECT *, unnest(['best', 'worst']) AS ranking FROM summary) QUALIFY place <= 5
