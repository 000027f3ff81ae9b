-- Per channel: hours from posting to collection, lower median, maximum and late share.
WITH l AS (SELECT channel_name, (epoch_us(scraped_at) - epoch_us(message_date)) / 3.6e9 AS lag
           FROM channel_posts WHERE message_date IS NOT NULL AND scraped_at IS NOT NULL)
SELECT channel_name, count(*) AS messages, quantile_disc(lag, 0.5) AS median_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag > 168) / count(*) AS late_share
FROM l GROUP BY channel_name
