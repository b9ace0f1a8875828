SELECT message_id, 'views' AS column_name, views AS value FROM (
  SELECT md5(CAST(message_id AS VARCHAR) || '-' || (strftime(message_date, '%Y-%m-%d %H:%M:%S') ||
        CASE WHEN epoch_us(message_date) % 1000000 = 0 THEN ''
             ELSE '.' || rtrim(lpad(CAST(epoch_us(message_date) % 1000000 AS VARCHAR), 6, '0'), '0') END)) AS message_key, message_id, md5(coalesce(channel_name, '_dbt_utils_surrogate_key_null_')) AS channel_key, md5(strftime(CAST(message_date AS DATE), '%Y-%m-%d')) AS date_key,
         message_text, message_length, views, forwards, replies, has_media, image_path,
         message_length > 0 AS has_text,
         (CAST(views AS BIGINT) + CAST(forwards AS BIGINT) + CAST(replies AS BIGINT)) AS total_engagement,
         CASE WHEN contains(lower(message_text), 'price') OR contains(lower(message_text), 'birr') OR contains(lower(message_text), 'etb') THEN 'Pricing'
              WHEN contains(lower(message_text), 'available') OR contains(lower(message_text), 'stock') THEN 'Availability'
              WHEN contains(lower(message_text), 'new') OR contains(lower(message_text), 'arrival') THEN 'New Product'
              WHEN contains(lower(message_text), 'discount') OR contains(lower(message_text), 'sale') OR contains(lower(message_text), 'promo') THEN 'Promotion'
              ELSE 'General' END AS content_category,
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
) WHERE message_date IS NOT NULL
) WHERE views < 0
UNION ALL
SELECT message_id, 'forwards' AS column_name, forwards AS value FROM (
  SELECT md5(CAST(message_id AS VARCHAR) || '-' || (strftime(message_date, '%Y-%m-%d %H:%M:%S') ||
        CASE WHEN epoch_us(message_date) % 1000000 = 0 THEN ''
             ELSE '.' || rtrim(lpad(CAST(epoch_us(message_date) % 1000000 AS VARCHAR), 6, '0'), '0') END)) AS message_key, message_id, md5(coalesce(channel_name, '_dbt_utils_surrogate_key_null_')) AS channel_key, md5(strftime(CAST(message_date AS DATE), '%Y-%m-%d')) AS date_key,
         message_text, message_length, views, forwards, replies, has_media, image_path,
         message_length > 0 AS has_text,
         (CAST(views AS BIGINT) + CAST(forwards AS BIGINT) + CAST(replies AS BIGINT)) AS total_engagement,
         CASE WHEN contains(lower(message_text), 'price') OR contains(lower(message_text), 'birr') OR contains(lower(message_text), 'etb') THEN 'Pricing'
              WHEN contains(lower(message_text), 'available') OR contains(lower(message_text), 'stock') THEN 'Availability'
              WHEN contains(lower(message_text), 'new') OR contains(lower(message_text), 'arrival') THEN 'New Product'
              WHEN contains(lower(message_text), 'discount') OR contains(lower(message_text), 'sale') OR contains(lower(message_text), 'promo') THEN 'Promotion'
              ELSE 'General' END AS content_category,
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
) WHERE message_date IS NOT NULL
) WHERE forwards < 0
