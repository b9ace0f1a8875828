SELECT image_path, processed_at, category,
       CASE category WHEN 'promotional' THEN 'Promotional (Person + Product)'
                     WHEN 'product_display' THEN 'Product Display'
                     WHEN 'lifestyle' THEN 'Lifestyle (Person Only)' ELSE 'Other' END AS category_label,
       CASE WHEN is_medical THEN 'Medical' ELSE 'Non-Medical' END AS medical_flag
FROM (
  SELECT image_path, channel, message_id, CASE WHEN coalesce(len(list_filter(detections, lambda d: d.class IN ('person'))) > 0, false) AND coalesce(len(list_filter(detections, lambda d: d.class IN ('bottle', 'box', 'package', 'container'))) > 0, false) THEN 'promotional'
              WHEN coalesce(len(list_filter(detections, lambda d: d.class IN ('bottle', 'box', 'package', 'container'))) > 0, false) THEN 'product_display'
              WHEN coalesce(len(list_filter(detections, lambda d: d.class IN ('person'))) > 0, false) THEN 'lifestyle'
              ELSE 'other' END AS category, coalesce(len(list_filter(detections, lambda d: d.class IN ('pill', 'capsule', 'tablet', 'bottle', 'syringe', 'bandage', 'glove', 'mask'))) > 0, false) AS is_medical,
         len(detections)::INTEGER AS total_detections, processed_at
  FROM (SELECT image_path, channel, message_id, processed_at,
               list_filter(detections, lambda d: coalesce(d.confidence > 0.25, false)) AS detections
        FROM (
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
))
  WHERE message_id IS NOT NULL
)
