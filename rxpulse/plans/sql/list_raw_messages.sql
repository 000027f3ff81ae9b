-- First listing page: the 100 newest messages (no title filter, no offset).
SELECT CAST(row_number() OVER (ORDER BY message_date DESC NULLS FIRST, id) AS INTEGER) AS position,
       id, message_id, chat_title, message_text, message_date
FROM channel_posts QUALIFY position <= 100
