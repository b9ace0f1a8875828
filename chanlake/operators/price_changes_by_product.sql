WITH priced AS (
  SELECT channel_name, message_text, message_date, message_id,
         TRY_CAST(replace(regexp_extract(message_text, '(\d{1,3}(?:,\d{3})+|\d+) *(?i:birr|etb|ብር)', 1), ',', '') AS BIGINT) AS price
  FROM message_store
  WHERE message_date IS NOT NULL AND regexp_extract(message_text, '(\d{1,3}(?:,\d{3})+|\d+) *(?i:birr|etb|ብር)', 1) <> ''
),
m AS (
  SELECT t.position, t.product, p.channel_name, p.message_date, p.message_id, p.price
  FROM priced p JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo'), (7, 'Cream'), (8, 'Serum'), (9, 'Antibiotic'), (10, 'Painkiller'), (11, 'Multivitamin')) AS t(position, product)
    ON contains(translate(p.message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(t.product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
  WHERE p.price IS NOT NULL
),
g AS (
  SELECT position, product, channel_name, count(*) AS priced_posts,
         min(message_date) AS first_date, max(message_date) AS latest_date,
         arg_min(price, (message_date, message_id)) AS first_price,
         arg_max(price, (message_date, message_id)) AS latest_price
  FROM m GROUP BY position, product, channel_name
)
SELECT product, channel_name, priced_posts, first_date, first_price, latest_date, latest_price,
       latest_price - first_price AS change,
       CASE WHEN first_price > 0 THEN floor((200 * 100 * (latest_price - first_price) + first_price)::DOUBLE / (2 * first_price)) / 100.0 END AS change_pct
FROM g ORDER BY position, channel_name
