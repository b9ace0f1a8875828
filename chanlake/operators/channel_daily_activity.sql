SELECT CAST(message_date AS DATE) AS date, count(*) AS messages, avg(views) AS avg_views
FROM message_store
WHERE channel_name = 'addis_pharma_hub' AND message_date >= TIMESTAMP '2024-05-25 00:00:00'
GROUP BY 1 ORDER BY date DESC
