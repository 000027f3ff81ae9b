-- The 50 newest messages whose text contains 'pain', ignoring case.
SELECT CAST(row_number() OVER (ORDER BY message_date DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, message_id, chat_title, message_text, message_date
FROM channel_posts WHERE message_text ILIKE '%pain%' QUALIFY rank <= 50
