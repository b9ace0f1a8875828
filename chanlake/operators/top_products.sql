WITH mentions AS (
  SELECT t.position, t.product, m.views
  FROM message_store m JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo'), (7, 'Cream'), (8, 'Serum'), (9, 'Antibiotic'), (10, 'Painkiller'), (11, 'Multivitamin')) AS t(position, product)
    ON m.message_text IS NOT NULL
   AND contains(translate(m.message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(t.product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
),
per_term AS (
  SELECT position, product, count(*) AS mentions, sum(views)::BIGINT AS s, count(views) AS n
  FROM mentions GROUP BY position, product
),
ranked AS (
  SELECT row_number() OVER (ORDER BY mentions DESC, position)::INTEGER AS rank, product, mentions,
         coalesce(CASE WHEN n > 0 THEN (floor((200 * (s) + (n))::DOUBLE / (2 * (n))) / 100.0) END, 0.0) AS avg_views,
         (count(*) OVER ())::INTEGER AS total_products_mentioned
  FROM per_term
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY rank
