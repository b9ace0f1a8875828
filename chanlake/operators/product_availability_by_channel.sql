WITH posts AS (
  SELECT *, translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM message_store
  WHERE message_date IS NULL OR message_date <= TIMESTAMP '2024-06-01 00:00:00'),
judged AS (
  SELECT *, CASE WHEN regexp_matches(folded, 'out of stock|unavailable|not available') THEN 'unavailable'
                 WHEN regexp_matches(folded, 'available|stock') THEN 'available' END AS status
  FROM posts)
SELECT t.product, channel_name, count(*) FILTER (status = 'available') AS available_posts,
       count(*) FILTER (status = 'unavailable') AS unavailable_posts,
       last(status ORDER BY message_date, message_id) FILTER (message_date IS NOT NULL) AS last_status, max(message_date) AS last_date
FROM judged JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo'), (7, 'Cream'), (8, 'Serum'), (9, 'Antibiotic'), (10, 'Painkiller'), (11, 'Multivitamin')) AS t(position, product) ON contains(folded, lower(t.product))
WHERE status IS NOT NULL GROUP BY t.product, channel_name
