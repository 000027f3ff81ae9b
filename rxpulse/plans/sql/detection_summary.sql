-- Images processed, total boxes and mean boxes per image.
SELECT count(*) AS images_processed, CAST(coalesce(sum(coalesce(len(detection_results), 0)), 0) AS BIGINT) AS total_detections,
       coalesce(sum(coalesce(len(detection_results), 0)) / nullif(count(*), 0), 0.0) AS avg_detections_per_image
FROM image_detections
