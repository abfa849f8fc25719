SELECT replace(strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts_text,
    nullif(evento, '') AS evento, nullif(cache_key, '') AS cache_key, t_res
FROM accepted
