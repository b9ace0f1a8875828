WITH c AS (
  SELECT channel_name, count(*) AS total_messages, count(*) FILTER (WHERE has_media) AS with_media
  FROM message_store GROUP BY channel_name
)
SELECT channel_name, total_messages, with_media, (floor((200 * (100 * with_media) + (total_messages))::DOUBLE / (2 * (total_messages))) / 100.0) AS media_percentage
FROM c ORDER BY media_percentage DESC, channel_name
