-- One-row overview of staged messages with the exact image percentage.
WITH s AS (
  SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS unique_channels,
         count(*) FILTER (WHERE has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument')) AS messages_with_images,
         count(*) FILTER (WHERE has_media) AS messages_with_media
  FROM channel_posts)
SELECT *, CASE WHEN total_messages > 0
               THEN ((messages_with_images * 20000 + total_messages) // (2 * total_messages)) / 100.0 END AS image_percentage
FROM s
