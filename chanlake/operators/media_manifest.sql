SELECT DISTINCT regexp_replace(channel_name, '^@', '') AS channel_name, id AS message_id,
       'images/' || regexp_replace(channel_name, '^@', '') || '/' || CAST(id AS VARCHAR) || '.jpg' AS image_path
FROM channel_posts
WHERE media.photo
  AND 'images/' || regexp_replace(channel_name, '^@', '') || '/' || CAST(id AS VARCHAR) || '.jpg' NOT IN (SELECT path FROM image_files)
