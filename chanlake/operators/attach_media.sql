WITH p AS (
  SELECT channel_name, id AS message_id, media IS NOT NULL AS has_media, fetched_at,
         'images/' || regexp_replace(channel_name, '^@', '') || '/' || CAST(id AS VARCHAR) || '.jpg' AS candidate
  FROM channel_posts
)
SELECT p.channel_name, p.message_id,
       CASE WHEN f.path IS NOT NULL THEN true ELSE p.has_media END AS has_media,
       CASE WHEN f.path IS NOT NULL THEN p.candidate END AS image_path,
       p.fetched_at
FROM p LEFT JOIN image_files f ON f.path = p.candidate
