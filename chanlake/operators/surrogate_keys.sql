SELECT message_id, md5(CAST(message_id AS VARCHAR) || '-' || (strftime(message_date, '%Y-%m-%d %H:%M:%S') ||
        CASE WHEN epoch_us(message_date) % 1000000 = 0 THEN ''
             ELSE '.' || rtrim(lpad(CAST(epoch_us(message_date) % 1000000 AS VARCHAR), 6, '0'), '0') END)) AS message_key, md5(coalesce(channel_name, '_dbt_utils_surrogate_key_null_')) AS channel_key, md5(strftime(CAST(message_date AS DATE), '%Y-%m-%d')) AS date_key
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
) WHERE message_date IS NOT NULL
