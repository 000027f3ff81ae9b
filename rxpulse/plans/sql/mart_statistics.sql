-- Mart totals, top ten titles and the fixed placeholder distributions.
WITH g AS (SELECT chat_title, count(*) AS n FROM channel_posts GROUP BY chat_title)
SELECT CAST(sum(n) AS BIGINT) AS total_messages, count(chat_title) AS total_channels,
       CAST(sum(n) AS BIGINT) AS total_medical_insights, 0.0 AS average_sentiment,
       (SELECT list({'channel_name': chat_title, 'message_count': n} ORDER BY n DESC, chat_title ASC NULLS FIRST)[1:10] FROM g)
         AS top_channels,
       MAP {'low': 0::BIGINT, 'medium': 0::BIGINT, 'high': 0::BIGINT} AS urgency_distribution,
       MAP {'high': 0::BIGINT, 'medium': 0::BIGINT, 'low': 0::BIGINT} AS medical_entity_distribution
FROM g
