SELECT image_path, processed_at,
       coalesce(list_sort(list_distinct(list_filter(list_transform(detections, lambda d: d.class), lambda c: c IS NOT NULL))), []) AS object_classes
FROM (
  SELECT image_path, processed_at, list_filter(detections, lambda d: coalesce(d.confidence > 0.25, false)) AS detections
  FROM object_detections
)
