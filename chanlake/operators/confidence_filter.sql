SELECT image_path, processed_at, detections FROM (
  SELECT image_path, processed_at, list_filter(detections, lambda d: coalesce(d.confidence > 0.25, false)) AS detections
  FROM object_detections
)
