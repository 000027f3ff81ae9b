-- Activity per channel title and period with the figures of stored enrichment rows.
WITH m AS (
    SELECT p.rowid_ AS r, p.chat_title, CAST(p.message_date AS DATE) AS d, e.*
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM channel_posts) p
    LEFT JOIN (SELECT raw_message_id, medical_entities, sentiment_score, urgency_level FROM message_enrichment) e
    ON e.raw_message_id = p.id),
l AS (
    SELECT *, 'daily' AS period, strftime(d, '%Y-%m-%d') AS date FROM m
    UNION ALL SELECT *, 'weekly', strftime(CAST(date_trunc('week', d) AS DATE), '%Y-W%U') FROM m
    UNION ALL SELECT *, 'monthly', strftime(d, '%Y-%m') FROM m
    UNION ALL SELECT *, 'total', 'all' FROM m)
SELECT chat_title AS channel_name, period, date, count(DISTINCT r) AS message_count,
       count(DISTINCT r) FILTER (WHERE len(medical_entities) > 0) AS medical_content_count,
       coalesce(avg(sentiment_score), 0.0) AS average_sentiment,
       count(*) FILTER (WHERE urgency_level = 'high') AS high,
       count(*) FILTER (WHERE urgency_level = 'medium') AS medium,
       count(*) FILTER (WHERE urgency_level = 'normal') AS normal
FROM l GROUP BY 1, 2, 3
