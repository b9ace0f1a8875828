WITH lines AS (
  SELECT translate(trim(channel_name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel_name,
         message_id, message_date, unnest(string_split(message_text, chr(10))) AS line
  FROM message_store WHERE message_date <= TIMESTAMP '2024-06-01 00:00:00'),
parsed AS (
  SELECT channel_name, message_id, message_date,
         regexp_extract(line, '(?s)^[ \t]*(?:[0-9]+\.[ \t]+)?([^ \t].*?)[ \t]+[-–—][ \t]+([0-9](?:,?[0-9]){0,14})[ \t]*(?:[bB][iI][rR][rR]|[eE][tT][bB]|ብር)', ['name', 'amount']) AS offer
  FROM lines WHERE channel_name <> ''),
offers AS (
  SELECT channel_name, message_id, message_date, min(CAST(replace(offer.amount, ',', '') AS BIGINT)) AS price,
         translate(regexp_replace(offer.name, '[ \t]+', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS item
  FROM parsed WHERE offer.amount <> '' GROUP BY ALL),
current AS (
  SELECT item, channel_name, first(price ORDER BY message_date DESC, message_id DESC) AS price,
         max(message_date) AS offered_at, count(*) AS posts
  FROM offers GROUP BY item, channel_name)
SELECT *, min(price) OVER (PARTITION BY item) AS lowest_price FROM current
