WITH top AS (
  SELECT message_id, channel_name, views, message_text FROM message_store
  WHERE message_text IS NOT NULL AND message_text <> ''
  ORDER BY views DESC NULLS LAST, message_id LIMIT 5
)
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, message_id)::INTEGER AS rank,
       message_id, channel_name, views,
       CASE WHEN length(message_text) <= 50 THEN message_text ELSE substring(message_text, 1, 50) || '...' END AS text_preview
FROM top ORDER BY rank
