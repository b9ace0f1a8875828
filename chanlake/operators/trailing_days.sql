SELECT message_id, message_date FROM message_store WHERE message_date >= TIMESTAMP '2024-05-25 00:00:00'
