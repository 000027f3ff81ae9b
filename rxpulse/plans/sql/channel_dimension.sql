-- One row per collector channel name, numbered in byte order, with its earliest-loaded chat id and title.
WITH f AS (SELECT channel_name, first(chat_id ORDER BY id) AS chat_id, first(chat_title ORDER BY id) AS chat_title
           FROM channel_posts WHERE channel_name IS NOT NULL GROUP BY channel_name)
SELECT CAST(row_number() OVER (ORDER BY channel_name COLLATE "binary") AS BIGINT) AS channel_id, channel_name, chat_id,
       chat_title, TIMESTAMP '2026-01-10 00:00:00' AS created_at, TIMESTAMP '2026-01-10 00:00:00' AS updated_at
FROM f
