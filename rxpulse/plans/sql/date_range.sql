-- Earliest and latest message time and distinct message days.
SELECT min(message_date) AS earliest_message, max(message_date) AS latest_message,
       count(DISTINCT CAST(message_date AS DATE)) AS unique_days
FROM channel_posts
