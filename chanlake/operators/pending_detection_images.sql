SELECT s.path, s.length FROM (
  SELECT path, length FROM image_files
  WHERE (suffix(path, '.jpg') OR suffix(path, '.jpeg') OR suffix(path, '.png') OR suffix(path, '.gif') OR suffix(path, '.bmp'))
    AND length > 0
) s
WHERE NOT EXISTS (
  SELECT 1 FROM object_detections o
  WHERE replace(o.image_path, '\', '/') = s.path OR suffix(replace(o.image_path, '\', '/'), '/' || s.path)
)
