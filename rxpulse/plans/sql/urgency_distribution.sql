-- Enrichment rows per non-NULL urgency level.
SELECT urgency_level, count(*) AS count FROM message_enrichment WHERE urgency_level IS NOT NULL GROUP BY urgency_level
