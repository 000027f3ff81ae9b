-- Forwarded sources with kind, numeric id, counts and first forward.
SELECT forward_from,
       CASE WHEN starts_with(forward_from, 'PeerChannel(') THEN 'channel'
            WHEN starts_with(forward_from, 'PeerUser(') THEN 'user' ELSE 'other' END AS source_kind,
       TRY_CAST(nullif(regexp_extract(forward_from, '(\d+)', 1), '') AS BIGINT) AS source_id,
       count(*) AS forwarded_messages, count(DISTINCT channel_name) AS channels, min(message_date) AS first_forwarded
FROM channel_posts WHERE forward_from IS NOT NULL GROUP BY forward_from
