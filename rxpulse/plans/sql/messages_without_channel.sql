-- Staged messages with no collector channel name.
SELECT id AS message_id, message_id AS telegram_message_id, chat_title, message_date
FROM channel_posts WHERE channel_name IS NULL
