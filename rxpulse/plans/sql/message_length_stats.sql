-- Per collector channel: mean, min and max text length in code points.
SELECT channel_name, avg(length(message_text)) AS avg_message_length,
       CAST(min(length(message_text)) AS INTEGER) AS min_message_length,
       CAST(max(length(message_text)) AS INTEGER) AS max_message_length, count(*) AS message_count
FROM channel_posts WHERE message_text IS NOT NULL GROUP BY channel_name
