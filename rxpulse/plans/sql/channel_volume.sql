-- Messages per dimension channel with the title of its earliest-loaded row.
WITH dim AS (SELECT channel_name, first(chat_title ORDER BY id) AS chat_title FROM channel_posts
             WHERE channel_name IS NOT NULL GROUP BY channel_name)
SELECT d.channel_name, d.chat_title, count(*) AS message_count
FROM channel_posts p JOIN dim d ON p.channel_name = d.channel_name GROUP BY d.channel_name, d.chat_title
