-- One-row overview of loaded messages.
SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS unique_channels,
       min(message_date) AS earliest_message, max(message_date) AS latest_message,
       count(*) FILTER (WHERE has_media) AS messages_with_media,
       count(*) FILTER (WHERE has_media AND media_type IN ('MessageMediaPhoto', 'MessageMediaDocument')) AS messages_with_images
FROM channel_posts
