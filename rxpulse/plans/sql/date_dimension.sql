-- Every day from the first to the last message date with calendar attributes.
WITH b AS (SELECT CAST(min(message_date) AS DATE) AS lo, CAST(max(message_date) AS DATE) AS hi FROM channel_posts),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b WHERE lo IS NOT NULL)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       CAST(day(date_id) AS INTEGER) AS day, CAST(dayofweek(date_id) AS INTEGER) AS day_of_week,
       CAST(dayofyear(date_id) AS INTEGER) AS day_of_year, rpad(monthname(date_id), 9, ' ') AS month_name,
       rpad(dayname(date_id), 9, ' ') AS day_name, dayofweek(date_id) IN (0, 6) AS is_weekend,
       CASE WHEN month(date_id) IN (12, 1, 2) THEN 'Winter' WHEN month(date_id) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date_id) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM d
