-- First page of insight rows by message id, then score (NULL first), then urgency.
WITH i AS (
  SELECT p.id AS message_id, p.chat_title, p.message_text, p.message_date, e.sentiment_score, e.urgency_level,
         CASE WHEN e.sentiment_score > 0.5 THEN 'positive' WHEN e.sentiment_score < -0.5 THEN 'negative'
              ELSE 'neutral' END AS sentiment_category,
         coalesce(len(e.medical_entities) >= 1, false) AS has_medical_content,
         CAST(nullif(len(e.medical_entities), 0) AS INTEGER) AS medical_entity_count
  FROM channel_posts p LEFT JOIN message_enrichment e ON p.id = e.raw_message_id)
SELECT * FROM i ORDER BY message_id, sentiment_score ASC NULLS FIRST, urgency_level ASC NULLS FIRST LIMIT 100
