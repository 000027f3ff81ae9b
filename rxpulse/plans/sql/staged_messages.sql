-- Staging projection: renamed ids and the never-NULL image flag.
SELECT id AS message_id, message_id AS telegram_message_id, chat_id, chat_title, channel_name, sender_id,
       sender_username, sender_first_name, sender_last_name, message_text, message_date, has_media,
       coalesce(has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument'), false) AS has_image,
       media_type, media_path, reply_to_msg_id, forward_from, scraped_at, created_at, raw_data
FROM channel_posts
