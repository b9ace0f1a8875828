WITH mentions AS (
  SELECT t.position, t.product
  FROM message_store m JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo')) AS t(position, product)
    ON m.message_text IS NOT NULL
   AND contains(translate(m.message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(t.product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
)
SELECT position::INTEGER AS position, product, count(*) AS mentions
FROM mentions GROUP BY position, product ORDER BY position
