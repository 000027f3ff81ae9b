-- The ten most recently processed images since 2025-06-01 with their box counts.
SELECT id, message_id, image_path, CAST(len(detection_results) AS INTEGER) AS detection_count, processed_at
FROM image_detections WHERE processed_at >= TIMESTAMP '2025-06-01 00:00:00'
ORDER BY processed_at DESC, id LIMIT 10
