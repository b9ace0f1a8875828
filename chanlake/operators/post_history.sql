WITH fetches AS (
  SELECT regexp_replace(channel_name, '^@', '') AS channel_name, id AS message_id, fetched_at, date AS message_date,
         coalesce(text, '') AS message_text, media IS NOT NULL AS has_media, coalesce(views, 0) AS views,
         coalesce(forwards, 0) AS forwards, coalesce(replies.replies, 0) AS replies
  FROM channel_posts),
seen AS (
  SELECT *, row_number() OVER (PARTITION BY channel_name, message_id, fetched_at
    ORDER BY views DESC, forwards DESC, replies DESC, message_date DESC NULLS LAST, message_text DESC, has_media DESC) AS k
  FROM fetches),
steps AS (
  SELECT *, lag(1) OVER w IS NULL OR
    row(views, forwards, replies, message_date, message_text, has_media) IS DISTINCT FROM
    row(lag(views) OVER w, lag(forwards) OVER w, lag(replies) OVER w, lag(message_date) OVER w, lag(message_text) OVER w, lag(has_media) OVER w) AS starts
  FROM seen WHERE k = 1
  WINDOW w AS (PARTITION BY channel_name, message_id ORDER BY fetched_at))
SELECT channel_name, message_id,
       CAST(row_number() OVER v AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
       message_date, message_text, has_media, views, forwards, replies
FROM steps WHERE starts
WINDOW v AS (PARTITION BY channel_name, message_id ORDER BY fetched_at)
