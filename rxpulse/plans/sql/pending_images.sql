-- Image files with no stored detection ('new') or changed after the last one ('changed').
WITH f AS (SELECT path, modified_at, regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1) AS stem
           FROM image_files WHERE regexp_matches(lower(path), '\.(jpg|jpeg|png|gif)$')),
i AS (SELECT path, modified_at, TRY_CAST(stem AS BIGINT) AS message_id FROM f WHERE regexp_matches(stem, '^[0-9]+$')),
d AS (SELECT message_id, max(processed_at) AS last, count(*) AS n FROM image_detections
      WHERE message_id IS NOT NULL GROUP BY 1)
SELECT i.path, i.message_id, CASE WHEN d.n IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM i LEFT JOIN d ON i.message_id = d.message_id
WHERE i.message_id IS NOT NULL AND (d.n IS NULL OR i.modified_at > d.last)
