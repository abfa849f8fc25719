SELECT request_id, status FROM checked_requests
