SELECT path, length FROM (
  SELECT path, length FROM image_files
  WHERE (suffix(path, '.jpg') OR suffix(path, '.jpeg') OR suffix(path, '.png') OR suffix(path, '.gif') OR suffix(path, '.bmp'))
    AND length > 0
)
