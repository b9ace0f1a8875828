SELECT id AS message_id, channel_name,
       CASE WHEN date IS NULL THEN NULL
            ELSE strftime(date, '%Y-%m-%dT%H:%M:%S') ||
                 CASE WHEN epoch_us(date) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us(date) % 1000000 AS VARCHAR), 6, '0') END
                 || '+00:00' END AS message_date,
       coalesce(text, '') AS message_text,
       media IS NOT NULL AS has_media,
       CAST(NULL AS VARCHAR) AS image_path,
       coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards, coalesce(replies.replies, 0) AS replies,
       fetched_at
FROM channel_posts
