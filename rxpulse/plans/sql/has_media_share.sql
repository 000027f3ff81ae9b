-- Count and exact half-up percentage per has_media value.
SELECT has_media, count(*) AS count,
       ((count(*) * 20000 + t.n) // (2 * t.n)) / 100.0 AS percentage
FROM channel_posts, (SELECT count(*) AS n FROM channel_posts) t GROUP BY has_media, t.n
