WITH listed AS (SELECT DISTINCT regexp_replace(channel, '^@', '') AS channel FROM (
  SELECT CASE WHEN contains(item, 't.me/') THEN regexp_extract(item, 't\.me/([^/]*)', 1) ELSE item END AS channel
  FROM (
  SELECT list_id, g.i AS item_at,
         regexp_replace(string_split(channels, ',')[g.i], '^\s+|\s+$', '', 'g') AS item
  FROM channel_lists, generate_series(1, len(string_split(channels, ','))) AS g(i)
  WHERE list_id = 18
)
) WHERE channel <> ''),
posts AS (
  SELECT regexp_replace(channel_name, '^@', '') AS channel, id, date, views, fetched_at FROM channel_posts
  WHERE regexp_replace(channel_name, '^@', '') IN (SELECT channel FROM listed)
),
firsts AS (
  SELECT channel, id, date, views FROM (
    SELECT *, row_number() OVER (PARTITION BY channel, id
                                 ORDER BY fetched_at NULLS FIRST, views NULLS FIRST, date NULLS FIRST) AS k
    FROM posts) WHERE k = 1
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY id DESC) AS rank FROM firsts)
SELECT channel AS channel_name, id, date, views, rank::INTEGER AS rank FROM ranked WHERE rank <= 1000
