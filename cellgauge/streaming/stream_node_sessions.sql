WITH sent AS (
    SELECT topic, IF(topic = 'xmlt_fast', content ->> 'nodeid', content ->> 'localDn') AS sender, sent_at
    FROM messages WHERE topic IN ('xmlt_fast', 'xmlhard')
),
marked AS (
    SELECT *,
        sent_at <= lag(sent_at) OVER (PARTITION BY topic, sender ORDER BY sent_at) + INTERVAL 30 MINUTE AS continues
    FROM sent WHERE sender IS NOT NULL
),
sessions AS (
    SELECT *, max(IF(continues, NULL, sent_at)) OVER (PARTITION BY topic, sender ORDER BY sent_at) AS first_sent
    FROM marked
)
SELECT topic, sender, first_sent, max(sent_at) AS last_sent, count(*) AS messages FROM sessions GROUP BY ALL
