SELECT * FROM answered_requests
