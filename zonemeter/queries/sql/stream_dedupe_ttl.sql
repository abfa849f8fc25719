SELECT * FROM kept_requests
