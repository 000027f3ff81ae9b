-- Messages and image messages per UTC calendar day with the padded day name.
SELECT CAST(message_date AS DATE) AS date_id, rpad(dayname(CAST(message_date AS DATE)), 9, ' ') AS day_name,
       count(*) AS message_count,
       count(*) FILTER (WHERE has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument')) AS messages_with_images
FROM channel_posts WHERE message_date IS NOT NULL GROUP BY 1, 2
