-- First page of detection rows, most recently processed first.
SELECT id, message_id, image_path, detection_results, processed_at
FROM image_detections ORDER BY processed_at DESC NULLS FIRST, id LIMIT 100
