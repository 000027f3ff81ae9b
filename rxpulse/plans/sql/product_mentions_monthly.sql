-- Product-category mentions per channel and month.
WITH m AS (SELECT lower(message_text) AS t, channel_name, strftime(message_date, '%Y-%m') AS month, message_date
           FROM channel_posts WHERE message_text IS NOT NULL),
c AS (
  SELECT 'Medical Product' AS product_name, * FROM m
   WHERE t LIKE '%medicine%' OR t LIKE '%drug%' OR t LIKE '%pill%' OR t LIKE '%tablet%' OR t LIKE '%syrup%' OR t LIKE '%injection%'
  UNION ALL SELECT 'Pain Relief', * FROM m
   WHERE t LIKE '%paracetamol%' OR t LIKE '%ibuprofen%' OR t LIKE '%aspirin%' OR t LIKE '%pain%'
  UNION ALL SELECT 'Antibiotics', * FROM m WHERE t LIKE '%antibiotic%' OR t LIKE '%amoxicillin%' OR t LIKE '%penicillin%')
SELECT channel_name, month, product_name, count(*) AS mention_count, max(message_date) AS last_mentioned
FROM c GROUP BY 1, 2, 3
