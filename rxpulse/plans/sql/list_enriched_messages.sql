-- First page of enrichment rows, most recently processed first.
SELECT id, raw_message_id, medical_entities, sentiment_score, urgency_level, processed_at
FROM message_enrichment ORDER BY processed_at DESC NULLS FIRST, id LIMIT 100
