-- Count and exact half-up percentage of all rows per non-NULL media type.
SELECT media_type, count(*) AS count,
       ((count(*) * 20000 + t.n) // (2 * t.n)) / 100.0 AS percentage
FROM channel_posts, (SELECT count(*) AS n FROM channel_posts) t
WHERE media_type IS NOT NULL GROUP BY media_type, t.n
