SELECT 'stg_messages' AS model, 'message_id' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE message_id IS NULL
UNION ALL
SELECT 'stg_messages' AS model, 'channel_name' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE channel_name IS NULL
UNION ALL
SELECT 'stg_messages' AS model, 'message_date' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE message_date IS NULL
UNION ALL
SELECT 'stg_messages' AS model, 'has_media' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE has_media IS NULL
UNION ALL
SELECT 'stg_messages' AS model, 'views' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE views IS NULL
UNION ALL
SELECT 'stg_messages' AS model, 'forwards' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE forwards IS NULL
UNION ALL
SELECT 'stg_messages' AS model, 'replies' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE replies IS NULL
UNION ALL
SELECT 'dim_channels' AS model, 'channel_key' AS column_name, CAST(channel_name AS VARCHAR) AS row_key FROM (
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
) WHERE channel_key IS NULL
UNION ALL
SELECT 'dim_channels' AS model, 'channel_name' AS column_name, CAST(channel_name AS VARCHAR) AS row_key FROM (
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
) WHERE channel_name IS NULL
UNION ALL
SELECT 'dim_channels' AS model, 'total_posts' AS column_name, CAST(channel_name AS VARCHAR) AS row_key FROM (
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
) WHERE total_posts IS NULL
UNION ALL
SELECT 'dim_dates' AS model, 'date_key' AS column_name, strftime(date_full, '%Y-%m-%d') AS row_key FROM (
  SELECT md5(strftime(date_full, '%Y-%m-%d')) AS date_key, date_full,
         CAST(epoch(date_full) AS BIGINT) AS date_epoch,
         dayofyear(date_full)::INTEGER AS day_of_year,
         dayofweek(date_full)::INTEGER AS day_of_week,
         rpad(dayname(date_full), 9, ' ') AS day_name,
         weekofyear(date_full)::INTEGER AS week_of_year,
         month(date_full)::INTEGER AS month_number,
         rpad(monthname(date_full), 9, ' ') AS month_name,
         quarter(date_full)::INTEGER AS quarter,
         year(date_full)::INTEGER AS year,
         dayofweek(date_full) IN (0, 6) AS is_weekend,
         CAST(date_trunc('month', date_full) AS DATE) AS first_day_of_month,
         last_day(date_full) AS last_day_of_month,
         CASE WHEN dayofweek(date_full) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM (
  SELECT CAST(d AS DATE) AS date_full
  FROM (SELECT min(CAST(message_date AS DATE)) AS lo, max(CAST(message_date AS DATE)) AS hi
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
) WHERE message_date IS NOT NULL) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE b.lo IS NOT NULL
)
) WHERE date_key IS NULL
UNION ALL
SELECT 'dim_dates' AS model, 'date_full' AS column_name, strftime(date_full, '%Y-%m-%d') AS row_key FROM (
  SELECT md5(strftime(date_full, '%Y-%m-%d')) AS date_key, date_full,
         CAST(epoch(date_full) AS BIGINT) AS date_epoch,
         dayofyear(date_full)::INTEGER AS day_of_year,
         dayofweek(date_full)::INTEGER AS day_of_week,
         rpad(dayname(date_full), 9, ' ') AS day_name,
         weekofyear(date_full)::INTEGER AS week_of_year,
         month(date_full)::INTEGER AS month_number,
         rpad(monthname(date_full), 9, ' ') AS month_name,
         quarter(date_full)::INTEGER AS quarter,
         year(date_full)::INTEGER AS year,
         dayofweek(date_full) IN (0, 6) AS is_weekend,
         CAST(date_trunc('month', date_full) AS DATE) AS first_day_of_month,
         last_day(date_full) AS last_day_of_month,
         CASE WHEN dayofweek(date_full) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM (
  SELECT CAST(d AS DATE) AS date_full
  FROM (SELECT min(CAST(message_date AS DATE)) AS lo, max(CAST(message_date AS DATE)) AS hi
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
) WHERE message_date IS NOT NULL) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE b.lo IS NOT NULL
)
) WHERE date_full IS NULL
UNION ALL
SELECT 'fct_messages' AS model, 'message_key' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE message_key IS NULL
UNION ALL
SELECT 'fct_messages' AS model, 'message_id' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE message_id IS NULL
UNION ALL
SELECT 'fct_messages' AS model, 'views' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE views IS NULL
UNION ALL
SELECT 'fct_messages' AS model, 'forwards' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE forwards IS NULL
UNION ALL
SELECT 'fct_messages' AS model, 'has_media' AS column_name, CAST(message_id AS VARCHAR) AS row_key FROM (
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
) WHERE has_media IS NULL
