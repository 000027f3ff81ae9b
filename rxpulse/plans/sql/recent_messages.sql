-- The 100 newest messages, NULL dates first, ties by id.
SELECT CAST(row_number() OVER (ORDER BY message_date DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, message_id, chat_id, chat_title, sender_id, sender_username, message_text, message_date,
       has_media, media_type, media_path, created_at
FROM channel_posts QUALIFY rank <= 100
