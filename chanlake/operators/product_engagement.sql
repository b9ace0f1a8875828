WITH mentions AS (
  SELECT t.position, t.product, m.views, m.forwards
  FROM message_store m JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo'), (7, 'Cream'), (8, 'Serum'), (9, 'Antibiotic'), (10, 'Painkiller'), (11, 'Multivitamin')) AS t(position, product)
    ON m.message_text IS NOT NULL
   AND contains(translate(m.message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(t.product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
)
SELECT product, count(*) AS mentions,
       coalesce(CASE WHEN count(views) > 0 THEN (floor((200 * (sum(views)::BIGINT) + (count(views)))::DOUBLE / (2 * (count(views)))) / 100.0) END, 0.0) AS avg_views,
       coalesce(CASE WHEN count(forwards) > 0 THEN (floor((200 * (sum(forwards)::BIGINT) + (count(forwards)))::DOUBLE / (2 * (count(forwards)))) / 100.0) END, 0.0) AS avg_forwards
FROM mentions GROUP BY position, product ORDER BY position
