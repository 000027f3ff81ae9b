-- The ten channel titles with most messages, ranked.
SELECT CAST(row_number() OVER (ORDER BY message_count DESC, channel_name ASC NULLS FIRST) AS INTEGER) AS rank,
       channel_name, message_count
FROM (SELECT chat_title AS channel_name, count(*) AS message_count FROM channel_posts GROUP BY chat_title)
QUALIFY rank <= 10
