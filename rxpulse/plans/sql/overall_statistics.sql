-- Totals over messages, images and enrichment with urgency counts and top titles.
WITH g AS (SELECT chat_title, count(*) AS n FROM channel_posts GROUP BY chat_title),
u AS (SELECT urgency_level, count(*) AS n FROM message_enrichment WHERE urgency_level IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM channel_posts) AS total_messages,
       (SELECT count(*) FROM image_detections) AS total_images,
       (SELECT count(*) FILTER (WHERE medical_entities IS NOT NULL) FROM message_enrichment) AS medical_content_count,
       (SELECT coalesce(avg(sentiment_score), 0.0) FROM message_enrichment) AS average_sentiment,
       (SELECT coalesce(map_from_entries(list({'k': urgency_level, 'v': n})), MAP {}) FROM u) AS urgency_distribution,
       (SELECT list({'chat_title': chat_title, 'message_count': n} ORDER BY n DESC, chat_title ASC NULLS FIRST)[1:10] FROM g)
         AS top_channels
