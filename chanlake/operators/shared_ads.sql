WITH ads AS (
  SELECT translate(regexp_replace(message_text, '[^\p{L}]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ad,
         translate(trim(channel_name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel, message_date, message_id
  FROM message_store)
SELECT ad, count(*) AS posts, count(DISTINCT channel) AS channels,
       first(channel ORDER BY message_date, message_id) FILTER (message_date IS NOT NULL) AS first_channel,
       min(message_date) AS first_date, max(message_date) AS last_date
FROM ads WHERE ad <> '' AND channel <> ''
GROUP BY ad HAVING count(DISTINCT channel) > 1
