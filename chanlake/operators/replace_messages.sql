WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id
                                 ORDER BY fetched_at DESC NULLS LAST, views DESC NULLS LAST, raw_data DESC NULLS LAST) AS k
    FROM (
  SELECT id AS message_id, channel_name, date AS message_date, coalesce(text, '') AS message_text,
         media IS NOT NULL AS has_media, CAST(NULL AS VARCHAR) AS image_path,
         coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards, coalesce(replies.replies, 0) AS replies,
         fetched_at,
         to_json(struct_pack(message_id := id, channel_name := channel_name, message_date := CASE WHEN date IS NULL THEN NULL
            ELSE strftime(date, '%Y-%m-%dT%H:%M:%S') ||
                 CASE WHEN epoch_us(date) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us(date) % 1000000 AS VARCHAR), 6, '0') END
                 || '+00:00' END,
                             message_text := coalesce(text, ''), has_media := media IS NOT NULL,
                             image_path := CAST(NULL AS VARCHAR), views := coalesce(views, 0),
                             forwards := coalesce(forwards, 0), replies := coalesce(replies.replies, 0)))::VARCHAR AS raw_data
  FROM channel_posts
)) WHERE k = 1
)
SELECT coalesce(w.message_id, t.message_id) AS message_id,
       CASE WHEN w.message_id IS NOT NULL THEN w.channel_name ELSE t.channel_name END AS channel_name,
       CASE WHEN w.message_id IS NOT NULL THEN w.message_date ELSE t.message_date END AS message_date,
       CASE WHEN w.message_id IS NOT NULL THEN w.message_text ELSE t.message_text END AS message_text,
       CASE WHEN w.message_id IS NOT NULL THEN coalesce(w.has_media, false) ELSE t.has_media END AS has_media,
       CASE WHEN w.message_id IS NOT NULL THEN w.image_path ELSE t.image_path END AS image_path,
       CASE WHEN w.message_id IS NOT NULL THEN w.views ELSE t.views END AS views,
       CASE WHEN w.message_id IS NOT NULL THEN w.forwards ELSE t.forwards END AS forwards,
       CASE WHEN w.message_id IS NOT NULL THEN w.replies ELSE t.replies END AS replies,
       CASE WHEN w.message_id IS NOT NULL THEN TIMESTAMP '2024-06-01 00:00:00' ELSE t.scraped_at END AS scraped_at,
       CASE WHEN w.message_id IS NOT NULL THEN w.raw_data ELSE t.raw_data END AS raw_data
FROM message_store t FULL OUTER JOIN w ON t.message_id = w.message_id
