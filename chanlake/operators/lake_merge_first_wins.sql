WITH existing AS (
  SELECT string_split(path, '/')[len(string_split(path, '/')) - 1] AS day,
         regexp_extract(string_split(path, '/')[len(string_split(path, '/'))], '^(.*)\.[^.]*$', 1) AS channel_name,
         message_id, 'existing' AS source, 0 AS src, path, pos, CAST(NULL AS TIMESTAMP) AS fetched_at, CAST(NULL AS BIGINT) AS seq
  FROM (
  SELECT path, pos::INTEGER AS pos, e,
         CASE WHEN json_type(e->'message_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'message_id' AS BIGINT) END AS message_id
  FROM (
  SELECT path, g.i - 1 AS pos, CAST(body AS JSON)->(g.i - 1) AS e
  FROM (SELECT path, body FROM lake_files WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY') f,
       generate_series(1, CAST(json_array_length(CAST(body AS JSON)) AS BIGINT)) AS g(i)
) WHERE json_type(e) = 'OBJECT'
)
),
new AS (
  SELECT CASE WHEN date IS NULL THEN 'unknown' ELSE strftime(date, '%Y-%m-%d') END AS day,
         regexp_replace(channel_name, '^@', '') AS channel_name, id AS message_id, 'new' AS source, 1 AS src,
         CAST(NULL AS VARCHAR) AS path, CAST(NULL AS INTEGER) AS pos, fetched_at, id AS seq
  FROM channel_posts
),
allr AS (SELECT * FROM existing UNION ALL SELECT * FROM new)
SELECT day, channel_name, message_id, source FROM (
  SELECT *, row_number() OVER (PARTITION BY day, channel_name, message_id
                               ORDER BY src, path NULLS FIRST, pos NULLS FIRST, fetched_at NULLS FIRST, seq NULLS FIRST) AS k
  FROM allr WHERE message_id IS NOT NULL AND message_id <> 0) WHERE k = 1
