-- Per month: messages, active channels and channels first seen that month.
WITH d AS (SELECT channel_name, strftime(message_date, '%Y-%m') AS month FROM channel_posts WHERE message_date IS NOT NULL),
f AS (SELECT channel_name, min(month) AS first_month FROM d WHERE channel_name IS NOT NULL GROUP BY 1)
SELECT month, count(*) AS messages, count(DISTINCT d.channel_name) AS active_channels,
       count(DISTINCT d.channel_name) FILTER (WHERE f.first_month = d.month) AS new_channels
FROM d LEFT JOIN f ON d.channel_name = f.channel_name GROUP BY month
