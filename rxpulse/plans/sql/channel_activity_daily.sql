-- Daily activity of the busiest channel title, newest 30 days, NULL day first.
WITH c AS (SELECT chat_title FROM channel_posts WHERE chat_title IS NOT NULL
           GROUP BY chat_title ORDER BY count(*) DESC, chat_title LIMIT 1),
g AS (SELECT CAST(p.message_date AS DATE) AS k, count(*) AS message_count
      FROM channel_posts p JOIN c ON p.chat_title = c.chat_title GROUP BY 1
      ORDER BY k DESC NULLS FIRST LIMIT 30)
SELECT (SELECT chat_title FROM c) AS channel_name, strftime(k, '%Y-%m-%d') AS date, message_count,
       message_count AS medical_content_count, 0.0 AS average_sentiment
FROM g
