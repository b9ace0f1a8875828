WITH hits AS (
  SELECT message_id, channel_name, message_date, message_text, views FROM message_store
  WHERE translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%birr%'
  ORDER BY views DESC NULLS LAST, message_id LIMIT 20
)
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, message_id)::INTEGER AS rank,
       message_id, channel_name, message_date, message_text, views,
       (count(*) OVER ())::INTEGER AS total_results
FROM hits ORDER BY rank
