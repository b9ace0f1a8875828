SELECT isoyear(CAST(message_date AS DATE))::INTEGER AS iso_year,
       weekofyear(CAST(message_date AS DATE))::INTEGER AS iso_week,
       CAST(date_trunc('week', CAST(message_date AS DATE)) AS DATE) AS week_start,
       count(*) AS messages, count(DISTINCT channel_name) AS channels, avg(views) AS avg_views
FROM message_store WHERE message_date IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY week_start
