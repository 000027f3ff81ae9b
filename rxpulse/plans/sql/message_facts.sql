-- Staged messages with the channel key (byte-order numbering) and the calendar day.
WITH d AS (SELECT channel_name, row_number() OVER (ORDER BY channel_name COLLATE "binary") AS channel_id
           FROM (SELECT DISTINCT channel_name FROM channel_posts WHERE channel_name IS NOT NULL))
SELECT p.id AS message_id, CAST(d.channel_id AS BIGINT) AS channel_id, CAST(p.message_date AS DATE) AS date_id,
       p.message_id AS telegram_message_id, p.chat_id, p.chat_title, p.channel_name, p.sender_id, p.sender_username,
       p.sender_first_name, p.sender_last_name, p.message_text, p.message_date, p.has_media,
       coalesce(p.has_media AND p.media_type IN ('MessageMediaPhoto', 'MessageMediaDocument'), false) AS has_image,
       p.media_type, p.media_path, p.reply_to_msg_id, p.forward_from, p.scraped_at, p.created_at, p.raw_data
FROM channel_posts p LEFT JOIN d ON p.channel_name = d.channel_name
