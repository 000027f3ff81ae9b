-- Presence counts of key fields with half-to-even percentages (exact integer arithmetic).
WITH c AS (SELECT count(*) AS total, count(*) FILTER (WHERE length(message_text) > 0) AS text_n,
                  count(*) FILTER (WHERE channel_name IS NOT NULL) AS channel_n,
                  count(*) FILTER (WHERE message_date IS NOT NULL) AS date_n,
                  count(*) FILTER (WHERE sender_username IS NOT NULL OR sender_id IS NOT NULL) AS sender_n
           FROM channel_posts),
m AS (SELECT 'Total Messages' AS metric, total AS value, total FROM c
      UNION ALL SELECT 'Messages with Text', text_n, total FROM c
      UNION ALL SELECT 'Messages with Channel Name', channel_n, total FROM c
      UNION ALL SELECT 'Messages with Date', date_n, total FROM c
      UNION ALL SELECT 'Messages with Sender Info', sender_n, total FROM c),
q AS (SELECT metric, value, total, (value * 10000) // total AS w, (value * 10000) % total AS r FROM m WHERE total > 0)
SELECT metric, value,
       (w + CASE WHEN 2 * r > total OR (2 * r = total AND w % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS completeness_percentage
FROM q
