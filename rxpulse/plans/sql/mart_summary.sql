-- One-row fact summary with one-decimal shares.
WITH s AS (
  SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS total_channels,
         count(*) FILTER (WHERE has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument')) AS messages_with_images,
         count(*) FILTER (WHERE has_media) AS messages_with_media,
         min(message_date) AS earliest_message, max(message_date) AS latest_message,
         count(DISTINCT CAST(message_date AS DATE)) AS active_days
  FROM channel_posts)
SELECT total_messages, total_channels, messages_with_images, messages_with_media,
       CASE WHEN total_messages > 0 THEN ((messages_with_images * 2000 + total_messages) // (2 * total_messages)) / 10.0 END AS image_share,
       CASE WHEN total_messages > 0 THEN ((messages_with_media * 2000 + total_messages) // (2 * total_messages)) / 10.0 END AS media_share,
       earliest_message, latest_message, active_days
FROM s
