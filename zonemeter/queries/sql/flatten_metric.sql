SELECT message_id, status, evento, cache_key, t_res FROM checked_messages LEFT JOIN accepted USING (message_id)
