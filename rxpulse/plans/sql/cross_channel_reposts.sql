-- Normalised texts posted in two or more collector channels.
WITH n AS (SELECT trim(regexp_replace(lower(message_text),
             '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')) AS text,
                  channel_name, message_date
           FROM channel_posts WHERE message_text IS NOT NULL)
SELECT text, count(DISTINCT channel_name) AS channel_count,
       list_sort(list_distinct(list(channel_name) FILTER (WHERE channel_name IS NOT NULL))) AS channels,
       count(*) AS message_count, min(message_date) AS first_posted
FROM n WHERE text <> '' GROUP BY text HAVING count(DISTINCT channel_name) >= 2
