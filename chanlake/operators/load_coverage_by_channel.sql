WITH records AS (
  SELECT path, CAST(body AS JSON)->(g.i - 1) AS e
  FROM (SELECT path, body FROM lake_files WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY') f,
       generate_series(1, CAST(json_array_length(CAST(body AS JSON)) AS BIGINT)) AS g(i)),
names AS (
  SELECT 'exported' AS stage, channel_name AS name, id FROM channel_posts
  UNION ALL
  SELECT 'lake', regexp_extract(path, '([^/]*)\.json$', 1), TRY_CAST(e->>'message_id' AS BIGINT) FROM records
  WHERE json_type(e) = 'OBJECT' AND json_type(e->'message_id') IN ('BIGINT', 'UBIGINT')
  UNION ALL
  SELECT 'stored', channel_name, message_id FROM message_store),
posts AS (
  SELECT DISTINCT stage, translate(regexp_replace(trim(name), '^@', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel_name, id
  FROM names WHERE id <> 0),
missing AS (
  SELECT DISTINCT regexp_replace(channel_name, '^@', '') AS name, id FROM channel_posts WHERE media.photo),
images_missing AS (
  SELECT translate(regexp_replace(trim(name), '^@', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel_name, count(*) AS n
  FROM missing WHERE 'images/' || name || '/' || id || '.jpg' NOT IN (SELECT path FROM image_files) GROUP BY 1),
processed AS (SELECT DISTINCT regexp_extract(replace(image_path, '\', '/'), '(images/.*)$', 1) AS path FROM object_detections),
images_pending AS (
  SELECT translate(regexp_replace(trim(string_split(path, '/')[2]), '^@', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel_name, count(*) AS n
  FROM image_files
  WHERE regexp_matches(path, '\.(jpg|jpeg|png|gif|bmp)$') AND length > 0 AND path NOT IN (SELECT path FROM processed) GROUP BY 1)
SELECT c.channel_name,
  (SELECT count(*) FROM posts p WHERE stage = 'exported' AND p.channel_name = c.channel_name) AS exported_posts,
  (SELECT count(*) FROM posts p WHERE stage = 'exported' AND p.channel_name = c.channel_name AND NOT EXISTS
    (SELECT 1 FROM posts q WHERE q.stage = 'lake' AND q.channel_name = p.channel_name AND q.id = p.id)) AS missing_in_lake,
  (SELECT count(*) FROM posts p WHERE stage = 'lake' AND p.channel_name = c.channel_name) AS lake_posts,
  (SELECT count(*) FROM posts p WHERE stage = 'lake' AND p.channel_name = c.channel_name AND NOT EXISTS
    (SELECT 1 FROM posts q WHERE q.stage = 'stored' AND q.channel_name = p.channel_name AND q.id = p.id)) AS missing_in_store,
  coalesce((SELECT n FROM images_missing m WHERE m.channel_name = c.channel_name), 0) AS images_missing,
  coalesce((SELECT n FROM images_pending m WHERE m.channel_name = c.channel_name), 0) AS images_pending
FROM (SELECT DISTINCT channel_name FROM posts WHERE stage <> 'stored') c
