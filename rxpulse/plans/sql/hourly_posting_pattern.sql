-- Messages per channel, weekday (Sunday 0) and UTC hour.
SELECT channel_name, CAST(dayofweek(message_date) AS INTEGER) AS day_of_week, CAST(hour(message_date) AS INTEGER) AS hour,
       count(*) AS messages
FROM channel_posts WHERE message_date IS NOT NULL GROUP BY 1, 2, 3
