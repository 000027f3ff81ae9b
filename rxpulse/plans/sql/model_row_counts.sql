-- Row counts of staging, both dimensions and the fact table.
SELECT 'stg_telegram_messages' AS model, count(*) AS count FROM channel_posts
UNION ALL SELECT 'dim_channels', count(DISTINCT channel_name) FROM channel_posts
UNION ALL SELECT 'dim_dates', coalesce(CAST(max(CAST(message_date AS DATE)) - min(CAST(message_date AS DATE)) AS BIGINT) + 1, 0)
  FROM channel_posts
UNION ALL SELECT 'fct_messages', count(*) FROM channel_posts
