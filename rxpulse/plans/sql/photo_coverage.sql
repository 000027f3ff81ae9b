-- Photo messages per channel with stored path, lake file and detections.
SELECT p.channel_name, count(*) AS photo_messages, count(p.media_path) AS with_path,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM image_files f WHERE f.path = p.media_path)) AS with_file,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM image_detections d WHERE d.message_id = p.message_id)) AS with_detections
FROM channel_posts p WHERE p.media_type = 'MessageMediaPhoto' GROUP BY p.channel_name
