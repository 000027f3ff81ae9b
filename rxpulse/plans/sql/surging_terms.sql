WITH dated AS (
    SELECT row_number() OVER () AS message, date_trunc('week', message_date)::DATE AS week_start, channel_name, message_text
    FROM channel_posts WHERE message_text IS NOT NULL AND message_date IS NOT NULL
), words AS (
    SELECT DISTINCT message, week_start, channel_name, lower(term) AS term
    FROM (SELECT message, week_start, channel_name,
                 unnest(regexp_extract_all(message_text, '[\p{L}\p{Nd}]+')) AS term FROM dated)
    WHERE regexp_matches(term, '\p{L}')
), found AS (
    SELECT week_start, term, count(*) AS messages, count(DISTINCT channel_name) AS channels FROM words GROUP BY ALL
), candidates AS (
    SELECT f.*,
           (SELECT count(*) FROM dated d WHERE d.week_start = f.week_start) AS n,
           (SELECT count(*) FROM dated d WHERE d.week_start >= f.week_start - 56 AND d.week_start < f.week_start) AS n_before,
           (SELECT coalesce(sum(p.messages), 0) FROM found p
            WHERE p.term = f.term AND p.week_start >= f.week_start - 56 AND p.week_start < f.week_start) AS k_before
    FROM found f
    WHERE messages >= 5 AND channels >= 3 AND week_start >= (SELECT min(week_start) FROM dated) + 56
)
SELECT week_start, term, messages, channels, n * k_before / n_before AS expected
FROM candidates
WHERE n_before > 0 AND messages * n_before >= 3 * k_before * n
