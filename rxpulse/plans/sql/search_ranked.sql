-- Newest 50 matches of 'pain' in text, title or username, ranked by where the text holds it.
WITH hits AS (
  SELECT id AS message_id, message_text, sender_username, chat_title, message_date
  FROM channel_posts
  WHERE message_text ILIKE '%pain%' OR chat_title ILIKE '%pain%' OR sender_username ILIKE '%pain%'
  ORDER BY message_date DESC NULLS FIRST, id LIMIT 50),
scored AS (
  SELECT *, CASE WHEN starts_with(lower(coalesce(message_text, '')), 'pain') THEN 1.5
                 WHEN contains(lower(coalesce(message_text, '')), 'pain') THEN 1.0 ELSE 0.0 END AS relevance_score
  FROM hits)
SELECT CAST(row_number() OVER (ORDER BY relevance_score DESC, message_date DESC NULLS FIRST, message_id) AS INTEGER) AS rank,
       message_id, message_text, sender_username, chat_title, message_date, relevance_score
FROM scored
