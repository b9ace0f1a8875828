WITH posts AS (
  SELECT message_id, trim(channel_name) AS channel, CAST(date_trunc('week', message_date) AS DATE) AS week_start,
         translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
         coalesce(views, 0)::BIGINT + coalesce(forwards, 0) + coalesce(replies, 0) AS engagement,
         CASE WHEN regexp_matches(lower(channel_name), 'chemed|medical') THEN 'Medical'
              WHEN regexp_matches(lower(channel_name), 'lobelia|cosmetic') THEN 'Cosmetics'
              WHEN regexp_matches(lower(channel_name), 'tikvah|pharma') THEN 'Pharmaceutical' ELSE 'Other' END AS channel_type
  FROM message_store WHERE channel_name <> '' AND message_date IS NOT NULL),
named AS (SELECT posts.*, t.topic FROM posts JOIN (VALUES (0, 'Paracetamol'), (1, 'Ibuprofen'), (2, 'Amoxicillin'), (3, 'Vitamin'), (4, 'Omega'), (5, 'Lotion'), (6, 'Shampoo'), (7, 'Cream'), (8, 'Serum'), (9, 'Antibiotic'), (10, 'Painkiller'), (11, 'Multivitamin')) AS t(position, topic) ON contains(folded, lower(t.topic)))
SELECT week_start, channel_type, topic, count(*) AS posts, count(DISTINCT channel) AS channels, CAST(sum(engagement) AS BIGINT) AS engagement
FROM named GROUP BY GROUPING SETS ((week_start, channel_type, topic), (week_start, topic), (channel_type, topic), (topic))
UNION ALL
SELECT week_start, channel_type, NULL, count(*), count(DISTINCT channel), CAST(sum(engagement) AS BIGINT)
FROM posts WHERE message_id IN (SELECT message_id FROM named)
GROUP BY GROUPING SETS ((week_start, channel_type), (week_start), (channel_type), ()) HAVING count(*) > 0
