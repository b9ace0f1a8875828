SELECT image_path, processed_at, CASE WHEN coalesce(len(list_filter(detections, lambda d: d.class IN ('person'))) > 0, false) AND coalesce(len(list_filter(detections, lambda d: d.class IN ('bottle', 'box', 'package', 'container'))) > 0, false) THEN 'promotional'
              WHEN coalesce(len(list_filter(detections, lambda d: d.class IN ('bottle', 'box', 'package', 'container'))) > 0, false) THEN 'product_display'
              WHEN coalesce(len(list_filter(detections, lambda d: d.class IN ('person'))) > 0, false) THEN 'lifestyle'
              ELSE 'other' END AS category FROM (
  SELECT image_path, processed_at, list_filter(detections, lambda d: coalesce(d.confidence > 0.25, false)) AS detections
  FROM object_detections
)
