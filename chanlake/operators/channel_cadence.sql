SELECT channel_name, days_active, posts_per_day FROM (
  SELECT md5(channel_name) AS channel_key, channel_name, max(channel_type) AS channel_type,
         min(message_date) AS first_post_date, max(message_date) AS last_post_date,
         count(*) AS total_posts,
         (floor((200 * (sum(views)::BIGINT) + (count(*)))::DOUBLE / (2 * (count(*)))) / 100.0) AS avg_views,
         (date_sub('day', min(message_date), max(message_date)) + 1)::INTEGER AS days_active,
         coalesce((floor((200 * (count(*)) + ((date_sub('day', min(message_date), max(message_date)) + 1)))::DOUBLE / (2 * ((date_sub('day', min(message_date), max(message_date)) + 1)))) / 100.0), count(*)::DOUBLE) AS posts_per_day,
         TIMESTAMP '2024-06-01 00:00:00' AS updated_at
  FROM (
  SELECT message_id,
         trim(channel_name, ' ') AS channel_name,
         message_date,
         coalesce(message_text, '') AS message_text,
         coalesce(has_media, false) AS has_media,
         image_path,
         coalesce(views, 0) AS views,
         coalesce(forwards, 0) AS forwards,
         coalesce(replies, 0) AS replies,
         scraped_at,
         length(coalesce(message_text, ''))::INTEGER AS message_length,
         CASE WHEN contains(lower(trim(channel_name, ' ')), 'chemed') OR contains(lower(trim(channel_name, ' ')), 'medical') THEN 'Medical'
              WHEN contains(lower(trim(channel_name, ' ')), 'lobelia') OR contains(lower(trim(channel_name, ' ')), 'cosmetic') THEN 'Cosmetics'
              WHEN contains(lower(trim(channel_name, ' ')), 'tikvah') OR contains(lower(trim(channel_name, ' ')), 'pharma') THEN 'Pharmaceutical'
              ELSE 'Other' END AS channel_type
  FROM message_store
  WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND channel_name <> ''
) GROUP BY channel_name
)
