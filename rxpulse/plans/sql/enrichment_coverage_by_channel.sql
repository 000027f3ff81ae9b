-- Per channel: loaded messages, those with at least one stored enrichment row, their share, and the newest run.
WITH e AS (SELECT raw_message_id, max(processed_at) AS newest FROM message_enrichment
           WHERE raw_message_id IS NOT NULL GROUP BY 1)
SELECT p.channel_name, count(*) AS messages, count(e.raw_message_id) AS enriched_messages,
       count(e.raw_message_id) / count(*) AS coverage, max(e.newest) AS newest_processed_at
FROM channel_posts p LEFT JOIN e ON e.raw_message_id = p.id GROUP BY 1
