SELECT channel_name, count(*) AS count FROM message_store GROUP BY channel_name ORDER BY count DESC, channel_name
