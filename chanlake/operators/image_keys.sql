SELECT image_path, channel, message_id FROM (
  SELECT image_path, processed_at, detections, channel,
         CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS message_id
  FROM (
  SELECT *, CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS channel,
         CASE WHEN contains(parts[len(parts)], '.') THEN regexp_extract(parts[len(parts)], '^(.*)\.[^.]*$', 1)
              ELSE parts[len(parts)] END AS stem
  FROM (
  SELECT *, string_split(p, '/') AS parts FROM (
  SELECT image_path, detections, processed_at,
         replace(image_path, '\', '/') AS p
  FROM object_detections
)
)
)
)
