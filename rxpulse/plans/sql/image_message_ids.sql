-- Message ids from image file names; other stems are skipped.
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM image_files
           WHERE regexp_matches(lower(path), '\.(jpg|jpeg|png|gif)$')),
s AS (SELECT path, regexp_extract(name, '^(.*)\.[^.]*$', 1) AS stem FROM f)
SELECT path, stem, CASE WHEN regexp_matches(stem, '^[0-9]+$') THEN TRY_CAST(stem AS BIGINT) END AS message_id,
       CASE WHEN regexp_matches(stem, '^[0-9]+$') THEN TRY_CAST(stem AS BIGINT) END IS NULL AS skipped,
       regexp_extract(path, '([^/]*)/[^/]*$', 1) AS channel_name,
       TRY_CAST(CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)/[^/]*/[^/]*$', 1), '^\d{4}-\d{2}-\d{2}$')
                     THEN regexp_extract(path, '([^/]*)/[^/]*/[^/]*$', 1) END AS DATE) AS scrape_date
FROM s
