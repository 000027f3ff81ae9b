-- Ten most active individual senders per channel with their latest non-empty username.
WITH r AS (SELECT * FROM channel_posts WHERE channel_name IS NOT NULL AND sender_id IS NOT NULL
           AND (chat_id IS NULL OR sender_id <> chat_id)),
s AS (SELECT channel_name, sender_id, count(*) AS messages,
             arg_max(sender_username, (message_date, id)) FILTER (WHERE sender_username IS NOT NULL AND sender_username <> '')
               AS last_username
      FROM r GROUP BY 1, 2)
SELECT channel_name, CAST(row_number() OVER (PARTITION BY channel_name ORDER BY messages DESC, sender_id) AS INTEGER) AS rank,
       sender_id, messages, last_username
FROM s QUALIFY rank <= 10
