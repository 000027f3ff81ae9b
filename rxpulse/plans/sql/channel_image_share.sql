-- Per collector channel: messages, image messages, exact image percentage.
SELECT channel_name, count(*) AS total_messages,
       count(*) FILTER (WHERE has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument')) AS messages_with_images,
       ((count(*) FILTER (WHERE has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument')) * 20000 + count(*))
         // (2 * count(*))) / 100.0 AS image_percentage
FROM channel_posts GROUP BY channel_name
