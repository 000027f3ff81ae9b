-- Per channel: stored enrichment rows disagreeing with today's text rules.
WITH t AS (SELECT id, channel_name, lower(coalesce(message_text, '')) AS x FROM channel_posts),
c AS (
  SELECT id, channel_name,
       list_filter([CASE WHEN contains(x, 'covid') THEN 'covid' END, CASE WHEN contains(x, 'vaccine') THEN 'vaccine' END,
        CASE WHEN contains(x, 'symptom') THEN 'symptom' END, CASE WHEN contains(x, 'treatment') THEN 'treatment' END,
        CASE WHEN contains(x, 'diagnosis') THEN 'diagnosis' END, CASE WHEN contains(x, 'patient') THEN 'patient' END,
        CASE WHEN contains(x, 'hospital') THEN 'hospital' END, CASE WHEN contains(x, 'doctor') THEN 'doctor' END,
        CASE WHEN contains(x, 'medicine') THEN 'medicine' END, CASE WHEN contains(x, 'disease') THEN 'disease' END,
        CASE WHEN contains(x, 'infection') THEN 'infection' END, CASE WHEN contains(x, 'fever') THEN 'fever' END,
        CASE WHEN contains(x, 'cough') THEN 'cough' END, CASE WHEN contains(x, 'headache') THEN 'headache' END,
        CASE WHEN contains(x, 'pain') THEN 'pain' END, CASE WHEN contains(x, 'emergency') THEN 'emergency' END,
        CASE WHEN contains(x, 'urgent') THEN 'urgent' END, CASE WHEN contains(x, 'critical') THEN 'critical' END],
        lambda e: e IS NOT NULL) AS e,
       greatest(-1.0, least(1.0, ((contains(x, 'good')::INT + contains(x, 'better')::INT + contains(x, 'improved')::INT
         + contains(x, 'recovered')::INT + contains(x, 'healthy')::INT) - (contains(x, 'bad')::INT + contains(x, 'worse')::INT
         + contains(x, 'sick')::INT + contains(x, 'pain')::INT + contains(x, 'emergency')::INT + contains(x, 'critical')::INT)) / 10.0)) AS s,
       CASE WHEN contains(x, 'emergency') OR contains(x, 'urgent') OR contains(x, 'critical') THEN 'high'
            WHEN contains(x, 'important') THEN 'medium' ELSE 'normal' END AS u
  FROM t),
j AS (
  SELECT c.channel_name,
         m.medical_entities IS DISTINCT FROM c.e AS em,
         round(m.sentiment_score, 1) IS DISTINCT FROM round(c.s, 1) AS sm,
         m.urgency_level IS DISTINCT FROM c.u AS um
  FROM message_enrichment m JOIN c ON m.raw_message_id = c.id)
SELECT channel_name, count(*) AS enriched_rows, count(*) FILTER (WHERE em) AS entity_mismatch,
       count(*) FILTER (WHERE sm) AS sentiment_mismatch, count(*) FILTER (WHERE um) AS urgency_mismatch,
       count(*) FILTER (WHERE em OR sm OR um) AS any_mismatch
FROM j GROUP BY channel_name
