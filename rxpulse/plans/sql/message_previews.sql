-- The ten newest messages with their first 100 characters.
SELECT CAST(row_number() OVER (ORDER BY message_date DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, channel_name, chat_title, message_date, left(message_text, 100) AS message_preview, has_media
FROM channel_posts QUALIFY rank <= 10
