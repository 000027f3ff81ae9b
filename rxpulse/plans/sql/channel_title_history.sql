-- Every (chat id, title) with counts, first/last seen and the chat's title count.
WITH t AS (SELECT chat_id, chat_title, count(*) AS messages, min(message_date) AS first_seen,
                  max(message_date) AS last_seen
           FROM channel_posts WHERE chat_id IS NOT NULL AND chat_title IS NOT NULL GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY chat_id) AS title_count FROM t
