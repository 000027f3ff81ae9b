-- Urgency tiers and mean keyword sentiment per collector channel.
WITH t AS (SELECT channel_name, lower(coalesce(message_text, '')) AS x FROM channel_posts),
s AS (SELECT channel_name,
        CASE WHEN contains(x, 'emergency') OR contains(x, 'urgent') OR contains(x, 'critical') THEN 'high'
             WHEN contains(x, 'important') THEN 'medium' ELSE 'normal' END AS u,
        greatest(-1.0, least(1.0, ((contains(x, 'good')::INT + contains(x, 'better')::INT + contains(x, 'improved')::INT
          + contains(x, 'recovered')::INT + contains(x, 'healthy')::INT) - (contains(x, 'bad')::INT + contains(x, 'worse')::INT
          + contains(x, 'sick')::INT + contains(x, 'pain')::INT + contains(x, 'emergency')::INT + contains(x, 'critical')::INT)) / 10.0)) AS s
      FROM t)
SELECT channel_name, count(*) AS messages, count(*) FILTER (WHERE u = 'high') AS high,
       count(*) FILTER (WHERE u = 'medium') AS medium, count(*) FILTER (WHERE u = 'normal') AS normal,
       avg(s) AS avg_sentiment
FROM s GROUP BY channel_name
