-- The 1000 highest-id distinct exported posts per channel link.
WITH d AS (SELECT DISTINCT * FROM exported_posts)
SELECT channel_url, id, date, text,
       CAST(row_number() OVER (PARTITION BY channel_url ORDER BY id DESC, date DESC NULLS LAST, text ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM d QUALIFY rank <= 1000
