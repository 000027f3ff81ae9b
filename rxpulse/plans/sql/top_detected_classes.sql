-- Ten most frequent detected classes, NULL names as 'unknown'.
WITH b AS (SELECT unnest(detection_results) AS box FROM image_detections),
c AS (SELECT coalesce(box.class_name, 'unknown') AS class_name, count(*) AS count FROM b GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, class_name) AS INTEGER) AS rank, class_name, count
FROM c QUALIFY rank <= 10
