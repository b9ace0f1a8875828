SELECT channel_name, count(*) AS count, avg(views) AS avg_views,
       count(*) FILTER (WHERE has_media) AS media_count
FROM message_store GROUP BY channel_name ORDER BY count DESC, channel_name
