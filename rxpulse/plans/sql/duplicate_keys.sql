-- Repeated non-NULL values of the columns declared unique.
SELECT 'channel_posts' AS table_name, 'id' AS column_name, id AS value, count(*) AS occurrences
  FROM channel_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'channel_posts', 'message_id', message_id, count(*) FROM channel_posts
  WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
UNION ALL
SELECT 'message_enrichment', 'raw_message_id', raw_message_id, count(*) FROM message_enrichment
  WHERE raw_message_id IS NOT NULL GROUP BY raw_message_id HAVING count(*) > 1
UNION ALL
SELECT 'image_detections', 'message_id', message_id, count(*) FROM image_detections
  WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
