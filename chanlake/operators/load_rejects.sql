WITH c AS (
  SELECT path, pos, message_id,
         CASE WHEN json_type(e->'channel_name') = 'VARCHAR' THEN e->>'channel_name' END AS channel_name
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
r AS (
  SELECT *, CASE WHEN message_id IS NULL THEN 'null_id' WHEN channel_name IS NULL THEN 'null_channel'
                 WHEN length(channel_name) > 100 THEN 'channel_too_long' END AS reason
  FROM c
)
SELECT path, pos, message_id, channel_name, reason FROM r WHERE reason IS NOT NULL
