SELECT message_id, channel_name FROM message_store WHERE has_media ORDER BY message_id LIMIT 20
