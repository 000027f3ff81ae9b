-- First page of fact messages by ascending surrogate id.
SELECT id AS message_id, message_id AS telegram_message_id, chat_title, channel_name, message_text, message_date,
       coalesce(has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument'), false) AS has_image
FROM channel_posts ORDER BY id LIMIT 100
