SELECT experiment, memory, list_position(['10mb', '25mb', '50mb', '200mb', '500mb'], memory) AS memory_rank,
    ['10 MB', '25 MB', '50 MB', '200 MB', '500 MB'][memory_rank] AS memory_label, hit_rate,
    row_number() OVER (ORDER BY memory_rank NULLS LAST, experiment) AS row_no
FROM summary WHERE distribution = 'zipf' AND policy = 'lru'
