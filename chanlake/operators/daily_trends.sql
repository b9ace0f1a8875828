WITH d AS (
  SELECT CAST(message_date AS DATE) AS date, count(*) AS messages, avg(views) AS avg_views
  FROM message_store WHERE message_date >= TIMESTAMP '2024-05-25 00:00:00' GROUP BY 1
)
SELECT date, messages, avg_views, (sum(messages) OVER ())::BIGINT AS total_messages FROM d ORDER BY date
