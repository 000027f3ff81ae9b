-- Messages mentioning each entity word per Monday week, with distinct channels.
WITH w AS (SELECT unnest(['covid', 'vaccine', 'symptom', 'treatment', 'diagnosis', 'patient', 'hospital', 'doctor',
                          'medicine', 'disease', 'infection', 'fever', 'cough', 'headache', 'pain', 'emergency',
                          'urgent', 'critical']) AS keyword)
SELECT w.keyword, CAST(date_trunc('week', CAST(p.message_date AS DATE)) AS DATE) AS week_start,
       count(*) AS messages, count(DISTINCT p.channel_name) AS channels
FROM channel_posts p JOIN w ON contains(lower(p.message_text), w.keyword)
WHERE p.message_date IS NOT NULL AND p.message_text IS NOT NULL GROUP BY 1, 2
