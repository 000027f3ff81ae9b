-- NULL counts of the not-null columns with pass flags.
WITH c AS (SELECT count(*) FILTER (WHERE id IS NULL) AS a, count(*) FILTER (WHERE message_id IS NULL) AS b,
                  count(*) FILTER (WHERE channel_name IS NULL) AS n FROM channel_posts)
SELECT 'channel_posts' AS table_name, 'id' AS column_name, a AS null_count, a = 0 AS passed FROM c
UNION ALL SELECT 'channel_posts', 'message_id', b, b = 0 FROM c
UNION ALL SELECT 'channel_posts', 'channel_name', n, n = 0 FROM c
UNION ALL SELECT 'fct_messages', 'channel_id', n, n = 0 FROM c
