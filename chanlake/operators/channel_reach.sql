WITH dated AS (SELECT * FROM message_store WHERE message_date IS NOT NULL),
per_channel AS (
  SELECT channel_name, count(*) AS posts,
         avg(CAST(coalesce(views, 0) AS BIGINT) + CAST(coalesce(forwards, 0) AS BIGINT) + CAST(coalesce(replies, 0) AS BIGINT)) AS avg_engagement
  FROM dated GROUP BY channel_name
),
weekly AS (
  SELECT channel_name, CAST(date_trunc('week', CAST(message_date AS DATE)) AS DATE) AS week_start,
         coalesce(sum(views), 0)::BIGINT AS week_views
  FROM dated GROUP BY 1, 2
),
latest AS (
  SELECT channel_name, max(week_start) AS latest_week_start FROM weekly GROUP BY channel_name
)
SELECT p.channel_name, p.posts, p.avg_engagement, l.latest_week_start, w.week_views AS latest_week_views,
       prev.week_views AS previous_week_views,
       CASE WHEN prev.week_views > 0
            THEN floor((200 * 100 * (w.week_views - prev.week_views) + prev.week_views)::DOUBLE / (2 * prev.week_views)) / 100.0 END AS views_growth_pct
FROM per_channel p
JOIN latest l ON l.channel_name = p.channel_name
JOIN weekly w ON w.channel_name = l.channel_name AND w.week_start = l.latest_week_start
LEFT JOIN weekly prev ON prev.channel_name = l.channel_name AND prev.week_start = l.latest_week_start - INTERVAL 7 DAY
ORDER BY p.avg_engagement DESC, p.channel_name
