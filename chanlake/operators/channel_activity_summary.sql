SELECT channel_name AS channel, count(*) AS total_messages,
       coalesce(CASE WHEN count(views) > 0 THEN (floor((200 * (sum(views)::BIGINT) + (count(views)))::DOUBLE / (2 * (count(views)))) / 100.0) END, 0.0) AS avg_views,
       coalesce(max(views), 0) AS max_views,
       count(*) FILTER (WHERE has_media) AS media_count
FROM message_store WHERE channel_name = 'addis_pharma_hub' GROUP BY channel_name
