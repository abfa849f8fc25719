SELECT r.request_id, r.cache_key, r.request_id = k.request_id AS kept, k.request_id AS kept_request_id
FROM requests r ASOF JOIN kept_requests k ON k.cache_key = r.cache_key AND r.ts >= k.ts
