SELECT message_id, channel_name FROM message_store
WHERE translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%birr%'
