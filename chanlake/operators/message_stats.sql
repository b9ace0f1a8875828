SELECT count(*) AS total_messages,
       sum(CAST(has_media AS INTEGER))::BIGINT AS with_media,
       (count(*) - sum(CAST(has_media AS INTEGER)))::BIGINT AS without_media,
       coalesce(CASE WHEN count(views) > 0 THEN (floor((200 * (sum(views)::BIGINT) + (count(views)))::DOUBLE / (2 * (count(views)))) / 100.0) END, 0.0) AS average_views,
       TIMESTAMP '2024-06-01 00:00:00' AS last_updated
FROM message_store
