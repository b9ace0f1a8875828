SELECT image_path, processed_at, coalesce(len(list_filter(detections, lambda d: d.class IN ('pill', 'capsule', 'tablet', 'bottle', 'syringe', 'bandage', 'glove', 'mask'))) > 0, false) AS is_medical FROM (
  SELECT image_path, processed_at, list_filter(detections, lambda d: coalesce(d.confidence > 0.25, false)) AS detections
  FROM object_detections
)
