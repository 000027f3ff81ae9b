-- Messages never enriched ('new') or loaded after every enrichment of theirs ('stale').
WITH e AS (SELECT raw_message_id, max(processed_at) AS last, count(*) AS n FROM message_enrichment
           WHERE raw_message_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.message_id, p.message_date,
       CASE WHEN e.n IS NULL THEN 'new' ELSE 'stale' END AS reason
FROM channel_posts p LEFT JOIN e ON p.id = e.raw_message_id
WHERE e.n IS NULL OR e.last IS NULL OR e.last < p.created_at
