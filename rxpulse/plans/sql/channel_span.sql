-- Per collector channel: messages and first and last message time.
SELECT channel_name, count(*) AS message_count, min(message_date) AS first_message, max(message_date) AS last_message
FROM channel_posts GROUP BY channel_name
