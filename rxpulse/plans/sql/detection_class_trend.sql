-- Per processing month and class: boxes and images holding the class.
WITH b AS (SELECT id, strftime(processed_at, '%Y-%m') AS month, unnest(detection_results) AS box
           FROM image_detections WHERE processed_at IS NOT NULL)
SELECT month, coalesce(box.class_name, 'unknown') AS class_name, count(*) AS boxes, count(DISTINCT id) AS images
FROM b GROUP BY 1, 2
