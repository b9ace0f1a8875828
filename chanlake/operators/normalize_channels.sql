WITH items AS (
  SELECT list_id, g.i AS item_at,
         regexp_replace(string_split(channels, ',')[g.i], '^\s+|\s+$', '', 'g') AS item
  FROM channel_lists, generate_series(1, len(string_split(channels, ','))) AS g(i)
),
named AS (
  SELECT list_id, item_at,
         CASE WHEN contains(item, 't.me/') THEN regexp_extract(item, 't\.me/([^/]*)', 1) ELSE item END AS channel
  FROM items
)
SELECT list_id, (row_number() OVER (PARTITION BY list_id ORDER BY item_at) - 1)::INTEGER AS pos, channel
FROM named WHERE channel <> ''
