WITH people AS (
    SELECT DISTINCT channel_name, sender_id, message_date::DATE AS day FROM channel_posts
    WHERE channel_name IS NOT NULL AND message_date IS NOT NULL AND sender_id > 0
), calendar AS (
    SELECT channel_name, unnest(generate_series(min(day), (SELECT max(day) FROM people), INTERVAL 1 DAY))::DATE AS day
    FROM people GROUP BY channel_name
)
SELECT c.channel_name, c.day,
       count(DISTINCT p.sender_id) FILTER (WHERE p.day > c.day - 7) AS active_7,
       count(DISTINCT p.sender_id) AS active_30
FROM calendar c
LEFT JOIN people p ON p.channel_name = c.channel_name AND p.day <= c.day AND p.day > c.day - 30
GROUP BY c.channel_name, c.day
