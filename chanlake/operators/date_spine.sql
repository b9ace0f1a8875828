SELECT date_full FROM (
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
