SELECT request_id, cache_key FROM requests
