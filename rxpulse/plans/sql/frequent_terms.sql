-- Twenty most frequent terms per channel (exact counts, ties by term).
WITH t AS (SELECT channel_name, unnest(regexp_extract_all(lower(message_text), '[\pL\pN]+')) AS term
           FROM channel_posts WHERE channel_name IS NOT NULL AND message_text IS NOT NULL),
c AS (SELECT channel_name, term, count(*) AS approx_count FROM t GROUP BY 1, 2)
SELECT channel_name, CAST(row_number() OVER (PARTITION BY channel_name ORDER BY approx_count DESC, term) AS INTEGER) AS rank,
       term, approx_count
FROM c QUALIFY rank <= 20
