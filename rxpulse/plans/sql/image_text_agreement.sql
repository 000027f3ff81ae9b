-- Photo messages with detections, by medical image score and medical text.
WITH w AS (SELECT * FROM (VALUES ('person', 1.0), ('bottle', 0.8), ('cup', 0.6), ('bowl', 0.5), ('knife', 0.9),
                                 ('spoon', 0.7), ('fork', 0.7), ('cell phone', 0.3), ('laptop', 0.4), ('book', 0.8),
                                 ('clock', 0.2), ('scissors', 0.9), ('toothbrush', 0.9)) v(class_name, weight)),
latest AS (SELECT message_id, arg_max(id, (processed_at, id)) AS det_id FROM image_detections
           WHERE message_id IS NOT NULL GROUP BY message_id),
boxes AS (SELECT d.id, unnest(d.detection_results) AS b FROM image_detections d),
score AS (SELECT boxes.id, avg(w.weight * b.confidence) AS s FROM boxes JOIN w ON b.class_name = w.class_name
          GROUP BY boxes.id),
t AS (SELECT p.message_id, lower(coalesce(p.message_text, '')) AS x FROM channel_posts p
      WHERE p.media_type = 'MessageMediaPhoto')
SELECT coalesce(score.s, 0.0) > 0.5 AS image_medical,
       (contains(x, 'covid') OR contains(x, 'vaccine') OR contains(x, 'symptom') OR contains(x, 'treatment')
        OR contains(x, 'diagnosis') OR contains(x, 'patient') OR contains(x, 'hospital') OR contains(x, 'doctor')
        OR contains(x, 'medicine') OR contains(x, 'disease') OR contains(x, 'infection') OR contains(x, 'fever')
        OR contains(x, 'cough') OR contains(x, 'headache') OR contains(x, 'pain') OR contains(x, 'emergency')
        OR contains(x, 'urgent') OR contains(x, 'critical')) AS text_medical,
       count(*) AS messages
FROM t JOIN latest l ON t.message_id = l.message_id LEFT JOIN score ON score.id = l.det_id
GROUP BY 1, 2
