-- Messages per channel title (NULL one group), largest first, first page of 100.
SELECT chat_title AS channel_name, count(*) AS message_count
FROM channel_posts GROUP BY chat_title
ORDER BY message_count DESC, chat_title ASC NULLS FIRST LIMIT 100
