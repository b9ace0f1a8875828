SELECT channel_name, CAST(hour(message_date) AS INTEGER) AS hour, count(*) AS posts, avg(views) AS avg_views
FROM message_store WHERE message_date IS NOT NULL GROUP BY ALL
