-- Row counts of every warehouse model after a fresh build.
SELECT 'stg_telegram_messages' AS model, count(*) AS row_count FROM channel_posts
UNION ALL SELECT 'dim_channels', count(DISTINCT channel_name) FROM channel_posts
UNION ALL SELECT 'dim_dates', coalesce(CAST(max(CAST(message_date AS DATE)) - min(CAST(message_date AS DATE)) AS BIGINT) + 1, 0)
  FROM channel_posts
UNION ALL SELECT 'fct_messages', count(*) FROM channel_posts
UNION ALL SELECT 'fct_medical_insights', count(*) FROM channel_posts p LEFT JOIN message_enrichment e ON p.id = e.raw_message_id
