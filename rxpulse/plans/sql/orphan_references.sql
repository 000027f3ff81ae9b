-- Child values that point at no loaded message.
SELECT 'enrichment' AS relation, raw_message_id AS child_value, count(*) AS child_rows
FROM message_enrichment e WHERE raw_message_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM channel_posts p WHERE p.id = e.raw_message_id) GROUP BY raw_message_id
UNION ALL
SELECT 'detection', message_id, count(*) FROM image_detections d WHERE message_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM channel_posts p WHERE p.message_id = d.message_id) GROUP BY message_id
