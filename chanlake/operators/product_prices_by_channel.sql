WITH priced AS (
  SELECT channel_name, message_text,
         TRY_CAST(replace(regexp_extract(message_text, '(\d{1,3}(?:,\d{3})+|\d+) *(?i:birr|etb|ብር)', 1), ',', '') AS BIGINT) AS price
  FROM message_store
  WHERE regexp_extract(message_text, '(\d{1,3}(?:,\d{3})+|\d+) *(?i:birr|etb|ብር)', 1) <> ''
),
mentions AS (
  SELECT t.position, t.product, p.channel_name, p.price
  FROM priced p JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo'), (7, 'Cream'), (8, 'Serum'), (9, 'Antibiotic'), (10, 'Painkiller'), (11, 'Multivitamin')) AS t(position, product)
    ON contains(translate(p.message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(t.product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
  WHERE p.price IS NOT NULL
)
SELECT product, channel_name, count(*) AS priced_posts, min(price) AS min_price, avg(price) AS avg_price,
       max(price) AS max_price
FROM mentions GROUP BY position, product, channel_name ORDER BY position, channel_name
