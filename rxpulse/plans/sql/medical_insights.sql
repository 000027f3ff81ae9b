-- Loaded messages left-joined to enrichment with category and entity flags.
SELECT p.id AS message_id, p.chat_title, p.sender_username, p.message_text, p.message_date, p.has_media,
       e.medical_entities, e.sentiment_score, e.urgency_level,
       CASE WHEN e.sentiment_score > 0.5 THEN 'positive' WHEN e.sentiment_score < -0.5 THEN 'negative' ELSE 'neutral' END
         AS sentiment_category,
       coalesce(len(e.medical_entities) >= 1, false) AS has_medical_content,
       CAST(nullif(len(e.medical_entities), 0) AS INTEGER) AS medical_entity_count
FROM channel_posts p LEFT JOIN message_enrichment e ON p.id = e.raw_message_id
