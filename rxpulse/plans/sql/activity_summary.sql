-- Totals over the busiest title's weekly activity report.
WITH c AS (SELECT chat_title FROM channel_posts WHERE chat_title IS NOT NULL
           GROUP BY chat_title ORDER BY count(*) DESC, chat_title LIMIT 1),
g AS (SELECT CAST(date_trunc('week', CAST(p.message_date AS DATE)) AS DATE) AS k, count(*) AS message_count
      FROM channel_posts p JOIN c ON p.chat_title = c.chat_title GROUP BY 1
      ORDER BY k DESC NULLS FIRST LIMIT 30)
SELECT CAST(coalesce(sum(message_count), 0) AS BIGINT) AS total_messages,
       CAST(coalesce(sum(message_count), 0) AS BIGINT) AS total_medical_content,
       avg(0.0) AS mean_sentiment, count(*) AS periods
FROM g
