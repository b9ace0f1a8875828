SELECT message_id, channel_name FROM message_store
WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND channel_name <> ''
