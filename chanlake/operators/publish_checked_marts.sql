SELECT message_id, reasons,
       CASE WHEN len(reasons) = 0 THEN md5(message_id || '-' ||
         CASE WHEN microsecond(message_date) % 1000000 = 0 THEN strftime(message_date, '%Y-%m-%d %H:%M:%S')
              ELSE rtrim(strftime(message_date, '%Y-%m-%d %H:%M:%S.%f'), '0') END) END AS message_key
FROM (
  SELECT *, list_filter([
    CASE WHEN message_date > TIMESTAMP '2024-06-01 00:00:00' THEN 'future_date' END,
    CASE WHEN forwards < 0 THEN 'negative_forwards' END,
    CASE WHEN views < 0 THEN 'negative_views' END,
    CASE WHEN channel_name = '' THEN 'no_channel' END,
    CASE WHEN message_date IS NULL THEN 'no_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM message_store)
