WITH m AS (SELECT coalesce(has_media, false) AS media, views FROM message_store)
SELECT count(*) FILTER (WHERE media) AS with_media,
       count(*) FILTER (WHERE NOT media) AS without_media,
       coalesce(CASE WHEN (count(views) FILTER (WHERE media)) > 0 THEN (floor((200 * ((sum(views) FILTER (WHERE media))::BIGINT) + ((count(views) FILTER (WHERE media))))::DOUBLE / (2 * ((count(views) FILTER (WHERE media))))) / 100.0) END, 0.0) AS avg_views_with_media,
       coalesce(CASE WHEN (count(views) FILTER (WHERE NOT media)) > 0 THEN (floor((200 * ((sum(views) FILTER (WHERE NOT media))::BIGINT) + ((count(views) FILTER (WHERE NOT media))))::DOUBLE / (2 * ((count(views) FILTER (WHERE NOT media))))) / 100.0) END, 0.0) AS avg_views_without_media,
       coalesce(CASE WHEN count(views) > 0 THEN (floor((200 * (sum(views)::BIGINT) + (count(views)))::DOUBLE / (2 * (count(views)))) / 100.0) END, 0.0) AS avg_views_all
FROM m
